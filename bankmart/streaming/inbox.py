"""Update live tables from files as they arrive.

An inbox has one folder per feed. ``campaign_interactions`` receives uploaded CSV files;
``contact_updates`` and ``holding_updates`` receive Parquet files of update records.
"""

from pyspark.sql import DataFrame, SparkSession

from bankmart.plans.clean import CleanTables
from bankmart.settings import Settings
from bankmart.sources.feeds import CONTACT_UPDATES, HOLDING_UPDATES, HOLDINGS, Feed
from bankmart.sources.landing import LandingFolder
from bankmart.sources.warehouse import Layer
from bankmart.streaming.contacts import (
    live_bronze_contacts,
    live_click_through,
    live_daily_contacts,
    live_latest_contacts,
)
from bankmart.streaming.holdings import live_click_conversions, live_upgrades
from bankmart.streaming.runtime import MAX_FILES_PER_BATCH, LiveTable, read_feed_stream

LIVE_TABLES = (
    "bronze_contacts",
    "latest_contacts",
    "click_through",
    "daily_contacts",
    "upgrades",
    "click_conversions",
)


def open_live_table(
    spark: SparkSession,
    name: str,
    inbox: str,
    data_dir: str,
    settings: Settings,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> LiveTable:
    """Open the named live table in the warehouse, ready to resume from its checkpoint."""
    folder = f"{Layer(spark, settings.warehouse, 'live').folder}/{name}"

    def read_stream(feed: Feed) -> DataFrame:
        return read_feed_stream(spark, feed, f"{inbox}/{feed.name}", files_per_batch)

    match name:
        case "bronze_contacts":
            return live_bronze_contacts(
                LandingFolder(spark, inbox), folder, files_per_batch
            )
        case "latest_contacts":
            return live_latest_contacts(read_stream(CONTACT_UPDATES), folder, settings)
        case "click_through":
            campaigns = CleanTables(spark, data_dir, settings).campaigns
            return live_click_through(
                read_stream(CONTACT_UPDATES), campaigns, folder, settings
            )
        case "daily_contacts":
            return live_daily_contacts(read_stream(CONTACT_UPDATES), folder, settings)
        case "upgrades":
            baseline_holdings = HOLDINGS.read(spark, data_dir)
            return live_upgrades(
                read_stream(HOLDING_UPDATES), baseline_holdings, folder, settings
            )
        case "click_conversions":
            streams = read_stream(CONTACT_UPDATES), read_stream(HOLDING_UPDATES)
            return live_click_conversions(*streams, folder, settings)
    raise KeyError(name)
