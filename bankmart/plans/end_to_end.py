"""End-to-end pipeline from uploaded CSV files through bronze and silver to the star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.audit import count_table_rows, union_all
from bankmart.plans.bronze import restore_feeds
from bankmart.plans.gold import StarSchema
from bankmart.plans.loading import BronzeLoader
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import BASE_FEEDS
from bankmart.sources.landing import LandingFolder
from bankmart.sources.storage import create_scratch_folder
from bankmart.sources.warehouse import Layer


def build_warehouse(
    source: LandingFolder, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build all twelve tables in ``target`` as of ``settings.today`` and return their row counts.

    Each table is fully overwritten from its upstream layer, so an interrupted run can be recovered
    by rerunning it. Malformed lines are quarantined and counted during the load.
    """
    BronzeLoader(source, target).load_all()
    bronze = Layer(source.spark, target, "bronze")
    star = StarSchema(source.spark, bronze.folder, replace(settings, warehouse=target))
    layers = {
        "bronze": {
            feed.name: feed.read(source.spark, bronze.folder) for feed in BASE_FEEDS
        },
        "silver": star.silver.rebuild_all(),
        "gold": star.rebuild_all(),
    }
    return union_all(
        count_table_rows(tables).select(F.lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )


def warehouse_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build bronze, silver and gold from the archived uploads and return row counts per table."""
    source = restore_feeds(spark, data_dir, *BASE_FEEDS)
    return build_warehouse(
        source, settings.warehouse or create_scratch_folder(spark), settings
    )
