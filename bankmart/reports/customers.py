"""Customer reports: cohort summaries, a per-customer overview and campaign target lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.numbers import WIDE_MONEY_TYPE
from bankmart.operators.metrics import mean_aggregates
from bankmart.operators.ranking import top_rows
from bankmart.plans.clean import CleanTables, holds_product, summarise_customers
from bankmart.settings import (
    BASIC_SAVER,
    CARD_CAMPAIGN,
    CREDIT_CARD,
    DEFAULTS,
    PREMIUM_SAVER,
    Settings,
)
from bankmart.sources.tidy import is_click
from bankmart.sources.warehouse import Layer

COHORT_MEASURES = ("age", "tenure", "income")
TARGETS_PER_CITY = 50

# Age band labels and their exclusive upper bounds. Older customers fall into OLDEST_BAND.
AGE_BANDS = {"under 30": 30, "30 to 44": 45, "45 to 59": 60}
OLDEST_BAND = "60 and over"
UNKNOWN = "unknown"


def _has_upgraded() -> Column:
    return (holds_product(BASIC_SAVER) & holds_product(PREMIUM_SAVER)).alias("upgraded")


def _age_band() -> Column:
    band = F.when(F.isnull("age"), UNKNOWN)
    for label, upper_bound in AGE_BANDS.items():
        band = band.when(F.col("age") < upper_bound, label)
    return band.otherwise(OLDEST_BAND)


def _get_card_campaign_responses(tables: CleanTables) -> DataFrame:
    return tables.responses.filter(F.col("campaign_id") == CARD_CAMPAIGN)


def card_penetration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute credit card penetration by city and age band.

    ``untapped`` counts customers who neither hold the card nor have been offered it.
    A null city or age band marks a subtotal across that dimension.
    """
    tables = CleanTables(spark, data_dir, settings)
    return (
        tables.demographics(holds_product(CREDIT_CARD).alias("has_card"))
        .join(_get_card_campaign_responses(tables), "customer_id", "left")
        .withColumns(
            {"city": F.coalesce("city", F.lit(UNKNOWN)), "age_band": _age_band()}
        )
        .cube("city", "age_band")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("has_card").alias("card_holders"),
            F.count_if(~F.col("has_card") & F.isnull("campaign_id")).alias("untapped"),
        )
        .withColumn("penetration", F.col("card_holders") / F.col("customers"))
    )


def card_holder_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the credit card holders by gender and marital status."""
    tables = CleanTables(spark, data_dir, settings)
    holders = tables.demographics(holds_product(CREDIT_CARD).alias("has_card")).filter(
        "has_card"
    )
    return holders.groupBy("gender", "marital_status").agg(
        F.count("*").alias("customers"), *mean_aggregates(*COHORT_MEASURES)
    )


def upgrader_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise holders of both savings products by city, by marital status/gender, and overall."""
    upgraders = (
        CleanTables(spark, data_dir, settings)
        .demographics(_has_upgraded())
        .filter("upgraded")
    )
    # Grouping sets emit no grand total for empty input, so add an all-null row to force one.
    # The aggregates ignore nulls, so the metrics are unaffected.
    padded = upgraders.unionByName(
        spark.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    breakdown = (
        F.when(F.grouping("city") == 0, "city")
        .when(F.grouping("gender") == 0, "marital_gender")
        .otherwise("total")
    )
    group_keys = ("city", "marital_status", "gender")
    summary = padded.groupingSets(
        [["city"], ["marital_status", "gender"], []], *group_keys
    ).agg(
        F.count("customer_id").alias("customers"),
        *mean_aggregates(*COHORT_MEASURES),
        breakdown.alias("breakdown"),
    )
    return summary.filter(
        (F.col("customers") > 0) | (F.col("breakdown") == "total")
    ).select("breakdown", *summary.columns[:-1])


def customer_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one row per customer with net position, products and campaign response metrics."""
    tables = CleanTables(spark, data_dir, settings)
    customers = tables.demographics(
        F.array_join(F.sort_array(F.collect_list("product_id")), ",").alias("products"),
        F.min("acquisition_date").alias("first_acquired"),
        F.max("acquisition_date").alias("last_acquired"),
        _has_upgraded(),
    )
    response_metrics = tables.responses.groupBy("customer_id").agg(
        F.count("*").alias("contacted"),
        F.count_if(is_click()).alias("clicked"),
        F.max(F.when(is_click(), F.col("click_date"))).alias("last_click_date"),
    )
    net_position = F.zeroifnull("total_assets") - F.zeroifnull("total_liabilities")
    overview = customers.join(response_metrics, "customer_id", "left").select(
        "customer_id",
        net_position.cast(WIDE_MONEY_TYPE).alias("net_position"),
        "products",
        "first_acquired",
        "last_acquired",
        "upgraded",
        F.zeroifnull("contacted").alias("campaigns_contacted"),
        F.zeroifnull("clicked").alias("campaigns_clicked"),
        "last_click_date",
    )
    return Layer(spark, settings.warehouse, "reports").replace(
        "customer_overview", overview
    )


def card_target_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each city's highest earners who have no credit card and have not been offered one."""
    tables = CleanTables(spark, data_dir, settings)
    eligible_customers = (
        summarise_customers(
            tables.holdings, settings, holds_product(CREDIT_CARD).alias("has_card")
        )
        .filter(~F.col("has_card"))
        .dropna(subset=["city", "income"])
        .join(_get_card_campaign_responses(tables), "customer_id", "left_anti")
    )
    order_by = [F.desc("income"), F.asc("customer_id")]
    return top_rows(
        eligible_customers, ["city"], order_by, TARGETS_PER_CITY, "city_rank"
    ).select("city", "city_rank", "customer_id", "income", "preferred_channel")
