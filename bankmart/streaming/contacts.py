"""Live tables built from the contact feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.numbers import percentage
from bankmart.operators.metrics import count_matches_by_group
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACT_UPDATES, CONTACTS
from bankmart.sources.landing import LandingFolder
from bankmart.sources.merge_table import build_aggregate_rule, build_keep_first_rule
from bankmart.sources.tidy import is_click, normalize_feed
from bankmart.streaming.backfill import Backfill, compute_batch_size
from bankmart.streaming.runtime import (
    LiveTable,
    create_append_sink,
    create_merge_sink,
    deduplicate_stream,
)

_CONTACT_KEY = ["customer_id", "campaign_id"]


def live_bronze_contacts(
    landing: LandingFolder, folder: str, files_per_batch: int
) -> LiveTable:
    """Define a bronze table that ingests each uploaded contact file exactly once."""
    return create_append_sink(landing.stream(CONTACTS, files_per_batch), folder)


def live_latest_contacts(
    updates: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveTable:
    """Track the most recently sent record per customer and campaign, regardless of arrival order."""
    order_columns = ["sent_time", "delivered_at", "update_id"]
    value_columns = ["promotion_type", "sent_date", "click_status", "click_date"]
    records = normalize_feed(
        updates, settings, _CONTACT_KEY, [*value_columns, *order_columns]
    )
    merge_rule = build_keep_first_rule(
        _CONTACT_KEY, [f"{name} DESC NULLS LAST" for name in order_columns]
    )
    table = create_merge_sink(records, folder, merge_rule, settings)
    return replace(table, read=lambda: table.read().drop("sent_time", "delivered_at"))


def live_click_through(
    contacts: DataFrame,
    campaigns: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
) -> LiveTable:
    """Track exact distinct counts of customers contacted and customers who clicked, per campaign.

    The "contacted" and "clicked" milestones are deduplicated per customer and campaign, so each
    micro-batch counts only new ones. Campaign names are joined at read time, so a renamed campaign
    shows its current name.
    """
    milestone_array = F.when(is_click(), F.lit(["contacted", "clicked"])).otherwise(
        F.lit(["contacted"])
    )
    milestones = normalize_feed(
        contacts, settings, _CONTACT_KEY, ["click_status"]
    ).select(*_CONTACT_KEY, F.explode(milestone_array).alias("milestone"))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("campaign_id").agg(
            F.count_if(F.col("milestone") == "contacted").alias("contacted"),
            F.count_if(F.col("milestone") == "clicked").alias("clicked"),
        )

    def read() -> DataFrame:
        ratio = percentage(F.col("clicked"), F.col("contacted")).alias(
            "click_through_ratio"
        )
        enriched_df = table.read().join(campaigns, "campaign_id", "left")
        return enriched_df.select(
            "campaign_id", "campaign_name", "contacted", "clicked", ratio
        )

    merge_rule = build_aggregate_rule(
        ["campaign_id"], {"contacted": "sum", "clicked": "sum"}
    )
    table = create_merge_sink(
        deduplicate_stream(milestones), folder, merge_rule, settings, aggregate_batch
    )
    return replace(table, read=read)


def live_daily_contacts(
    updates: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveTable:
    """Track records and clicks by sent date and promotion type, counting each ``update_id`` once."""
    group_keys = ["sent_date", "promotion_type"]
    count_columns = ["records", "click_records"]
    optional_columns = ["update_id", "promotion_type", "click_status"]
    records = deduplicate_stream(
        normalize_feed(updates, settings, ["sent_date"], optional_columns)
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return count_matches_by_group(batch_df, group_keys, is_click(), *count_columns)

    merge_rule = build_aggregate_rule(group_keys, dict.fromkeys(count_columns, "sum"))
    return create_merge_sink(records, folder, merge_rule, settings, aggregate_batch)


def stream_bronze_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the bronze table from archived contact uploads in micro-batches."""
    backfill = Backfill(spark, data_dir, settings, "bronze_contacts")
    landing = backfill.uploads(CONTACTS)
    files_per_batch = compute_batch_size(landing.file_count(CONTACTS))
    return live_bronze_contacts(landing, backfill.folder, files_per_batch).catch_up()


def stream_latest_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the latest contact per customer and campaign from contact updates."""
    backfill = Backfill(spark, data_dir, settings, "latest_contacts")
    updates = backfill.replay(CONTACT_UPDATES)
    return live_latest_contacts(updates, backfill.folder, settings).catch_up()


def stream_click_through(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill each campaign's reach and click-through percentage from the contact feed."""
    campaigns = CleanTables(spark, data_dir, settings).campaigns
    backfill = Backfill(spark, data_dir, settings, "click_through")
    contacts = backfill.replay(CONTACTS)
    return live_click_through(contacts, campaigns, backfill.folder, settings).catch_up()


def stream_daily_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill daily counts from contact updates, dropping duplicates but including late data."""
    backfill = Backfill(spark, data_dir, settings, "daily_contacts")
    updates = backfill.replay(CONTACT_UPDATES)
    return live_daily_contacts(updates, backfill.folder, settings).catch_up()
