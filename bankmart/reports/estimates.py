"""Approximate aggregations on the raw feeds, where exact results would require a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.numbers import MONEY_TYPE
from bankmart.operators.sketches import (
    approx_distinct_cube,
    find_heavy_hitters,
    overlap_matrix,
    approx_quantiles,
)
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS, HOLDINGS
from bankmart.sources.tidy import normalize_feed

BALANCE_PERCENTILES = (1, 25, 50, 75, 99)

# Midpoint between the key frequency that must be reported (1%) and the one that must not (0.5%).
_HEAVY_HITTER_SUPPORT = 0.0075


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customers reached per campaign and month; null keys mark subtotals."""
    raw_contacts = CONTACTS.read(spark, data_dir)
    contacts = normalize_feed(
        raw_contacts, settings, ["customer_id", "campaign_id", "sent_date"]
    )
    contacts_with_month = contacts.withColumn(
        "month_start", F.trunc("sent_date", "month")
    )
    reach = approx_distinct_cube(
        contacts_with_month, ["campaign_id", "month_start"], "customer_id"
    )
    return reach.withColumnRenamed("estimate", "reach")


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate audience overlap (Jaccard similarity) for each pair of campaigns."""
    contacts = normalize_feed(
        CONTACTS.read(spark, data_dir), settings, ["customer_id", "campaign_id"]
    )
    overlaps = overlap_matrix(contacts, "campaign_id", "customer_id")
    return overlaps.withColumnRenamed("other", "other_campaign_id")


def approx_balance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate balance percentiles per product (about 0.1% rank error) for outlier thresholds."""
    balance_column = "total_account_balance"
    balances = normalize_feed(
        HOLDINGS.read(spark, data_dir), settings, ["product_id", balance_column]
    )
    balance_cents = (F.col(balance_column) * 100).cast("bigint")
    return approx_quantiles(
        balances, ["product_id"], balance_cents, BALANCE_PERCENTILES
    ).select(
        "product_id",
        "pct",
        "value_count",
        (F.col("quantile").cast("decimal(12,0)") / 100)
        .cast(MONEY_TYPE)
        .alias("balance"),
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find raw IDs in 1% or more of contacts: invalid IDs, house accounts and large campaigns."""
    raw_contacts = CONTACTS.read(spark, data_dir)
    return find_heavy_hitters(
        raw_contacts, ["customer_id", "campaign_id"], _HEAVY_HITTER_SUPPORT
    )
