"""Product acquisition reports: trends, affinities and purchase sequences."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.operators.calendar import date_spine
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.metrics import (
    count_matches_by_group,
    discrete_quantiles,
    group_total,
)
from bankmart.operators.skew import get_shuffle_partitions
from bankmart.plans.clean import CleanTables
from bankmart.settings import CREDIT_CARD, DEFAULTS, Settings
from bankmart.sources.feeds import HOLDINGS
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import normalize_feed

TRAILING_DAYS = 28

_PRODUCTS_PER_SALT = 16


def build_daily_series(holdings: DataFrame, as_of_date: date) -> DataFrame:
    """Count daily acquisitions per product over the last year, with trailing and running totals."""
    end_date = F.lit(as_of_date)
    start_date = F.add_months(F.lit(as_of_date + timedelta(days=1)), -12)
    # Acquisitions before the first trailing window roll up to this date to seed the running total.
    baseline_date = F.date_sub(start_date, TRAILING_DAYS)
    acquisition_date = F.col("acquisition_date")
    bucket_date = F.when(
        acquisition_date <= end_date, F.greatest(acquisition_date, baseline_date)
    )
    map_entry = F.when(F.col("day").isNotNull(), F.struct("day", "count"))
    product_counts = (
        holdings.groupBy("product_id", bucket_date.alias("day"))
        .count()
        .groupBy("product_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("count_by_day"))
    )
    daily_counts = product_counts.select(
        "*", date_spine(baseline_date, end_date).alias("full_date")
    ).select(
        "product_id",
        "full_date",
        F.zeroifnull(F.try_element_at("count_by_day", "full_date")).alias(
            "acquisitions"
        ),
    )
    product_window = Window.partitionBy("product_id").orderBy("full_date")
    trailing_window = product_window.rowsBetween(1 - TRAILING_DAYS, Window.currentRow)
    return daily_counts.withColumns(
        {
            f"trailing_{TRAILING_DAYS}_days": F.sum("acquisitions").over(
                trailing_window
            ),
            "running_total": F.sum("acquisitions").over(product_window),
        }
    ).filter(F.col("full_date") >= start_date)


def build_product_pairs(customer_products: DataFrame) -> DataFrame:
    """Return the ordered product pairs in each distinct basket, with its ``customers`` count.

    Baskets are deduplicated by a 128-bit XOR checksum of their product hashes, which avoids
    collecting them into arrays. One representative customer is kept per basket, and the self-join
    is salted to spread large baskets across tasks.
    """
    checksums = (F.bit_xor(F.xxhash64(F.lit(seed), "product_id")) for seed in (1, 2))
    baskets = (
        customer_products.groupBy("customer_id")
        .agg(F.struct(*checksums).alias("basket"), F.count("*").alias("products"))
        .groupBy(
            "basket", F.ceil(F.col("products") / _PRODUCTS_PER_SALT).alias("salts")
        )
        .agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("customers"))
    )
    basket_items = materialize(
        skew_aware_join(
            customer_products, baskets.drop("basket"), ["customer_id"], "inner"
        )
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    join_inputs = (
        basket_items.withColumn("salt", F.pmod(F.xxhash64("product_id"), "salts")),
        basket_items.select(
            "customer_id", F.col("product_id").alias("other_product_id"), exploded_salt
        ),
    )
    join_keys = ["customer_id", "salt"]
    salted, replicated = (
        df.repartition(get_shuffle_partitions(basket_items), *join_keys)
        for df in join_inputs
    )
    pairs = salted.join(replicated.hint("merge"), join_keys)
    return pairs.filter(F.col("product_id") != F.col("other_product_id"))


def compute_product_affinities(holdings: DataFrame) -> DataFrame:
    """Compute confidence and lift for each ordered pair of products held by the same customer."""
    customer_products = materialize(holdings.select("customer_id", "product_id"))
    holder_counts = customer_products.groupBy("product_id").agg(
        F.count("*").alias("holders")
    )
    pair_counts = (
        build_product_pairs(customer_products)
        .groupBy("product_id", "other_product_id")
        .agg(F.sum("customers").alias("both_holders"))
    )
    confidence = F.col("both_holders") / F.col("holders")
    other_support = (
        F.col("other_holders")
        / customer_products.agg(F.count_distinct("customer_id")).scalar()
    )
    return (
        pair_counts.join(holder_counts, "product_id")
        .join(
            holder_counts.toDF("other_product_id", "other_holders"), "other_product_id"
        )
        .select(
            "product_id",
            "other_product_id",
            "both_holders",
            confidence.alias("confidence"),
            (confidence / other_support).alias("lift"),
        )
    )


def acquisition_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total and credit card acquisitions by month and customer city."""
    acquisitions = CleanTables(spark, data_dir, settings).portfolios.select(
        "product_id",
        F.trunc("acquisition_date", "month").alias("month_start"),
        F.min("city").over(Window.partitionBy("customer_id")).alias("city"),
    )
    is_card = F.col("product_id") == CREDIT_CARD
    return count_matches_by_group(
        acquisitions,
        ["month_start", "city"],
        is_card,
        "acquisitions",
        "card_acquisitions",
    )


def acquisitions_year_to_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each product's acquisitions from 1 January through today."""
    is_ytd = F.col("acquisition_date").between(
        date(settings.today.year, 1, 1), settings.today
    )
    holdings = CleanTables(spark, data_dir, settings).portfolios
    return holdings.groupBy("product_id", "product_type").agg(
        F.count_if(is_ytd).alias("acquisitions")
    )


def daily_acquisition_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gap-filled daily acquisitions per product over the last year, for trend charts."""
    return build_daily_series(
        CleanTables(spark, data_dir, settings).portfolios, settings.today
    )


def product_affinity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run market basket analysis on customer holdings to identify cross-sell opportunities."""
    return compute_product_affinities(CleanTables(spark, data_dir, settings).portfolios)


def product_sequences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report next-product transitions and the median days between them, for offer timing.

    Each customer's products are ordered by first acquisition date, with ties broken by product ID.
    ``next_product_id`` is null when the customer has no subsequent acquisition.
    """
    holding_keys = ["customer_id", "product_id"]
    transition_keys = ["product_id", "next_product_id"]
    customer_window = Window.partitionBy("customer_id").orderBy("day", "product_id")
    transitions = (
        normalize_feed(
            HOLDINGS.read(spark, data_dir),
            settings,
            [*holding_keys, "acquisition_date"],
        )
        .groupBy(*holding_keys)
        .agg(F.min("acquisition_date").alias("day"))
        .select(
            "product_id",
            F.lead("product_id").over(customer_window).alias("next_product_id"),
            F.datediff(F.lead("day").over(customer_window), "day").alias("days"),
        )
    )
    return discrete_quantiles(
        transitions, transition_keys, "days", {"median_days": 50}
    ).select(
        *transition_keys,
        F.col("row_count").alias("customers"),
        (F.col("row_count") / group_total("row_count", ["product_id"])).alias("share"),
        "median_days",
    )
