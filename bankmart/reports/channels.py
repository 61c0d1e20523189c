"""Campaign channel reports: planned versus actual usage and click performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.metrics import count_matches_by_group, group_total
from bankmart.operators.ranking import top_k_by_frequency
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS
from bankmart.sources.tidy import is_blank, is_click, normalize_feed

TOP_PROMOTION_TYPES = 3


def allocate_channel_budgets(
    campaigns: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each clean campaign into one row per channel, splitting its budget equally."""
    tokens = F.transform(F.split("channel", ","), lambda token: F.trim(token))
    channels = F.array_distinct(
        F.filter(tokens, lambda token: ~is_blank(token, settings))
    )
    return campaigns.withColumn("channels", channels).select(
        "campaign_id",
        F.explode("channels").alias("channel"),
        (F.col("budget").cast("double") / F.size("channels")).alias("budget_share"),
    )


def channel_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each channel's planned budget with its actual contacts and clicks."""
    tables = CleanTables(spark, data_dir, settings)
    planned = allocate_channel_budgets(tables.campaigns, settings).withColumn(
        "is_planned", F.lit(True)
    )
    contacts = tables.contacts.withColumnRenamed("promotion_type", "channel").dropna(
        subset="channel"
    )
    actual = count_matches_by_group(
        contacts, ["campaign_id", "channel"], is_click(), "contacts", "clicked"
    )
    unplanned_contacts = F.when(F.col("is_planned").isNull(), F.col("contacts"))
    return (
        planned.join(actual, ["campaign_id", "channel"], "full")
        .groupBy("channel")
        .agg(
            F.count("is_planned").alias("planned_campaigns"),
            F.sum("budget_share").alias("planned_budget"),
            F.sum("contacts").alias("contacts"),
            F.sum("clicked").alias("clicked"),
            F.sum(unplanned_contacts).alias("unplanned_contacts"),
        )
        .fillna(0)
    )


def preferred_channel_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure click-rate lift by preferred channel and actual contact channel."""
    tables = CleanTables(spark, data_dir, settings)
    group_keys = ["preferred_channel", "promotion_type"]
    contacts = tables.contacts.join(tables.customers, "customer_id", "left")
    counts = count_matches_by_group(
        contacts, group_keys, is_click(), "contacts", "clicked"
    ).dropna(subset=group_keys)
    baseline_rate = group_total("clicked", group_keys[:1]) / group_total(
        "contacts", group_keys[:1]
    )
    return counts.withColumn(
        "click_rate", F.col("clicked") / F.col("contacts")
    ).withColumn("lift", F.try_divide("click_rate", baseline_rate))


def top_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the most frequent promotion types per campaign and overall (null ``campaign_id``)."""
    group_keys = ["campaign_id", "promotion_type"]
    counts = (
        normalize_feed(CONTACTS.read(spark, data_dir), settings, group_keys)
        .groupBy(*group_keys)
        .count()
    )
    with_overall = counts.withColumn(
        "campaign_id", F.explode(F.array("campaign_id", F.lit(None)))
    )
    return top_k_by_frequency(
        with_overall,
        "promotion_type",
        TOP_PROMOTION_TYPES,
        ["campaign_id"],
        weight="count",
    ).select("campaign_id", "frequency_rank", "promotion_type", "row_count")
