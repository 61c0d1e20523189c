"""Data quality reports on the raw feeds, with metrics to share with the feed owners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.audit import union_all
from bankmart.operators.joins import skew_aware_join
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import (
    BASE_FEEDS,
    CONTACT_UPDATES,
    CONTACTS,
    HOLDING_UPDATES,
    HOLDINGS,
    PROFILE_ATTRIBUTES,
    Feed,
)
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import is_blank, is_click, normalize_feed, tidy_value

LATE_AFTER_DAYS = 2

# (baseline feed, update feed, columns whose value distribution should stay stable)
_DRIFT_CHECKS = (
    (
        HOLDINGS,
        HOLDING_UPDATES,
        ["product_id", "preferred_channel", "city", "marital_status"],
    ),
    (CONTACTS, CONTACT_UPDATES, ["promotion_type", "click_status"]),
)


def profile_cells(
    table_name: str, raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null, usable, junk and unparseable cells and distinct normalized values per column.

    Raw values are aggregated before parsing, so each distinct value is parsed only once.
    """
    cells = raw_df.unpivot([], raw_df.columns, "column_name", "text")
    value_counts = cells.groupBy("column_name", "text").count()
    text, value = F.col("text"), F.col("value")
    parsed_value = F.coalesce(
        *(
            F.when(
                F.col("column_name") == name, tidy_value(name, settings).cast("string")
            )
            for name in raw_df.columns
        )
    )
    category = (
        F.when(text.isNull(), "null")
        .when(value.isNotNull(), "usable")
        .when(is_blank(text, settings), "junk")
        .otherwise("unreadable")
    )
    classified_df = (
        value_counts.withColumns(dict.fromkeys(raw_df.columns, text))
        .select("column_name", "text", "count", parsed_value.alias("value"))
        .withColumn("kind", category)
    )
    column_names_df = raw_df.sparkSession.tvf.explode(F.lit(raw_df.columns)).toDF(
        "column_name"
    )
    return (
        classified_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            *(
                _sum_where(F.col("kind") == name).alias(f"{name}_cells")
                for name in ("null", "usable", "junk", "unreadable")
            ),
            F.count_distinct("value").alias("distinct_values"),
        )
    )


def _sum_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def feed_quality_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every column of the three raw feeds."""
    return union_all(
        profile_cells(feed.name, feed.read(spark, data_dir), settings)
        for feed in BASE_FEEDS
    )


def feed_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure distribution drift between each initial extract and its incremental updates.

    ``drift`` is the total variation distance, from 0 to 1: the fraction of update rows that would
    have to change for the distributions to match. Null counts as a value, so a column that
    degrades to junk is also detected. Redelivered records are deduplicated.
    """

    def read_normalized(feed: Feed, columns: list[str]) -> DataFrame:
        raw_df = feed.read(spark, data_dir)
        if "update_id" in feed.columns:
            raw_df = raw_df.select("update_id", *columns).distinct()
        return normalize_feed(raw_df, settings, optional=columns)

    cells = union_all(
        read_normalized(feed, columns)
        .unpivot([], columns, "column_name", "value")
        .withColumns(
            {"table_name": F.lit(baseline.name), "is_later": F.lit(feed is updates)}
        )
        for baseline, updates, columns in _DRIFT_CHECKS
        for feed in (baseline, updates)
    )
    group_keys = ["table_name", "column_name"]
    counts = materialize(
        cells.groupBy(*group_keys, "value").agg(
            F.count_if(~F.col("is_later")).alias("before"),
            F.count_if("is_later").alias("after"),
        )
    )
    totals = counts.groupBy(*group_keys).agg(
        F.sum("before").alias("extract_rows"), F.sum("after").alias("delivered_rows")
    )
    share_delta = F.try_divide("after", "delivered_rows") - F.try_divide(
        "before", "extract_rows"
    )
    return (
        skew_aware_join(counts, totals, group_keys)
        .groupBy(*totals.columns)
        .agg(
            (F.sum(F.abs(share_delta)) / 2).alias("drift"),
            F.count_if(F.col("before") == 0).alias("new_values"),
        )
    )


def customer_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customer attributes with conflicting values, and the most frequent value of each."""
    profiles = normalize_feed(
        HOLDINGS.read(spark, data_dir), settings, ["customer_id"], PROFILE_ATTRIBUTES
    )
    return (
        profiles.withColumn("customer_name", F.lower("customer_name"))
        .unpivot("customer_id", list(PROFILE_ATTRIBUTES), "attribute", "value")
        .dropna(subset="value")
        .groupBy("customer_id", "attribute", "value")
        .count()
        .groupBy("customer_id", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
            F.max("count").alias("top_rows"),
        )
        .filter(F.col("value_count") > 1)
    )


def contact_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count issues that cleaning doesn't catch per campaign: unknown customers, invalid dates."""
    columns = ["customer_id", "campaign_id", "sent_date", "click_status", "click_date"]
    contacts = normalize_feed(
        CONTACTS.read(spark, data_dir), settings, optional=columns
    )
    campaigns = CleanTables(spark, data_dir, settings).campaigns.select(
        "campaign_id", "launch_date", F.lit(True).alias("is_campaign")
    )
    customers = normalize_feed(
        HOLDINGS.read(spark, data_dir), settings, ["customer_id"]
    ).distinct()
    joined_df = skew_aware_join(
        skew_aware_join(contacts, campaigns, ["campaign_id"]),
        customers.withColumn("is_holder", F.lit(True)),
        ["customer_id"],
    )
    violations = {
        "missing_customer": F.isnull("customer_id"),
        "unknown_customer": F.isnotnull("customer_id") & F.isnull("is_holder"),
        "click_before_sent": F.col("click_date") < F.col("sent_date"),
        "undated_click": is_click() & F.isnull("click_date"),
        "sent_before_launch": F.col("sent_date") < F.col("launch_date"),
    }
    return joined_df.groupBy(
        "campaign_id", F.isnotnull("is_campaign").alias("campaign_known")
    ).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )


def late_contact_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report late-arriving and duplicate contact records per delivery date."""
    columns = ["update_id", "delivered_at", "sent_date", "click_date"]
    records = (
        normalize_feed(
            CONTACT_UPDATES.read(spark, data_dir), settings, optional=columns
        )
        .withColumn("delivery_date", F.col("delivered_at").cast("date"))
        .withColumn(
            "delay", F.datediff("delivery_date", F.greatest("sent_date", "click_date"))
        )
        .groupBy("delivery_date", "update_id", "delay")
        .count()
    )
    return records.groupBy("delivery_date").agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("records"),
        F.count_if(F.isnull("delay")).alias("undated"),
        F.count_if(F.col("delay") >= LATE_AFTER_DAYS).alias("late_records"),
        F.max("delay").alias("max_delay_days"),
    )
