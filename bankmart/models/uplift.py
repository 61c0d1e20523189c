"""Estimate incremental acquisitions per campaign using stratified control groups.

Customers are stratified by age, income and tenure. A contacted customer's acquisitions in the
response window after first contact are compared with those of the controls over the same days.
Controls are customers in the same stratum whom the campaign never contacted. This adjusts for
audience composition and seasonality, but not for targeting on attributes absent from the feeds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.numbers import count_true
from bankmart.operators.calendar import date_spine
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.metrics import group_total
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import normalize_feed

# Bin boundaries for each stratification attribute. Nulls get a separate bin.
STRATUM_BOUNDARIES = {
    "age": (30, 45, 60),
    "income": (50_000, 75_000, 100_000),
    "tenure": (2, 6),
}

_CAMPAIGN_STRATUM_KEYS = ["campaign_id", "stratum"]


def estimate_uplift(
    customers: DataFrame, first_contacts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each campaign's uplift as observed minus expected baseline acquisitions.

    Args:
        customers: Cleaned customers with an ``acquired`` array of product acquisition dates.
        first_contacts: One row per customer and campaign, with the ``first_sent`` date.

    A contacted customer is ``matched`` and included in the estimate if the first contact is on or
    before today and the stratum has at least one control. There is no pairwise matching: control
    totals are computed by subtracting the campaign audience from the stratum totals.
    """
    stratified_df = materialize(
        customers.select("customer_id", "acquired", _stratum_key().alias("stratum"))
    )
    audience = skew_aware_join(first_contacts, stratified_df, ["customer_id"], "inner")
    daily_counts = materialize(_aggregate_audience_by_day(audience, settings))
    with_controls = daily_counts.join(
        stratified_df.groupBy("stratum").count(), "stratum"
    ).withColumn(
        "controls", F.col("count") - group_total("contacted", _CAMPAIGN_STRATUM_KEYS)
    )
    is_matched = (F.col("controls") > 0) & (F.col("day") <= settings.today)
    observed = with_controls.groupBy("campaign_id").agg(
        F.sum("contacted").alias("contacted"),
        F.sum(F.when(is_matched, F.col("contacted"))).alias("matched"),
        F.sum(F.when(is_matched, F.col("followed"))).alias("observed"),
    )
    expected = _estimate_expected_acquisitions(
        with_controls.filter(is_matched), daily_counts, stratified_df, settings
    )
    return (
        observed.join(expected, "campaign_id", "left")
        .fillna(0)
        .withColumn("uplift", F.col("observed") - F.col("expected"))
        .withColumn("standard_error", F.sqrt(F.col("observed") + F.col("variance")))
        .drop("variance")
    )


def _stratum_key() -> Column:
    bin_indices = (
        F.coalesce(
            count_true(F.col(name) >= boundary for boundary in boundaries), F.lit(-1)
        )
        for name, boundaries in STRATUM_BOUNDARIES.items()
    )
    return F.concat_ws("/", *bin_indices)


def _aggregate_audience_by_day(audience: DataFrame, settings: Settings) -> DataFrame:
    """Count first contacts and total and in-window acquisitions per campaign, stratum and day."""
    events = audience.select(
        *_CAMPAIGN_STRATUM_KEYS,
        "first_sent",
        F.posexplode(F.concat(F.array("first_sent"), "acquired")).alias(
            "position", "day"
        ),
    )
    is_acquisition = F.col("position") > 0
    in_response_window = F.datediff("day", "first_sent").between(
        0, settings.response_days
    )
    return events.groupBy(*_CAMPAIGN_STRATUM_KEYS, "day").agg(
        F.count_if(~is_acquisition).alias("contacted"),
        F.count_if(is_acquisition).alias("by_audience"),
        F.count_if(is_acquisition & in_response_window).alias("followed"),
    )


def _estimate_expected_acquisitions(
    matched_counts: DataFrame,
    daily_counts: DataFrame,
    customers: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Sum daily control acquisitions, weighted by the ratio of in-window contacts to controls.

    The variance assumes Poisson-distributed counts.
    """
    window_end = F.least(
        F.date_add("day", settings.response_days), F.lit(settings.today)
    )
    weights = (
        matched_counts.filter(F.col("contacted") > 0)
        .withColumn("day", date_spine(F.col("day"), window_end))
        .groupBy(*_CAMPAIGN_STRATUM_KEYS, "day")
        .agg(F.sum(F.col("contacted") / F.col("controls")).alias("weight"))
    )
    stratum_acquisitions = (
        customers.select("stratum", F.explode("acquired").alias("day"))
        .groupBy("stratum", "day")
        .agg(F.count("*").alias("by_everyone"))
    )
    weight = F.col("weight")
    control_acquisitions = F.col("by_everyone") - F.zeroifnull("by_audience")
    return (
        weights.join(daily_counts, [*_CAMPAIGN_STRATUM_KEYS, "day"], "left")
        .join(stratum_acquisitions, ["stratum", "day"])
        .groupBy("campaign_id")
        .agg(
            F.sum(weight * control_acquisitions).alias("expected"),
            F.sum(weight * weight * control_acquisitions).alias("variance"),
        )
    )


def campaign_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each campaign's incremental acquisitions, with standard error and unit cost."""
    clean_tables = CleanTables(spark, data_dir, settings)
    contact_keys = ["customer_id", "campaign_id"]
    first_contacts = (
        normalize_feed(
            CONTACTS.read(spark, data_dir), settings, contact_keys, ["sent_date"]
        )
        .groupBy(*contact_keys)
        .agg(F.min("sent_date").alias("first_sent"))
    )
    customers = clean_tables.demographics(
        F.collect_list("acquisition_date").alias("acquired")
    )
    estimates = estimate_uplift(customers, first_contacts, settings)
    unit_cost = F.when(F.col("uplift") >= 1, F.col("budget") / F.col("uplift"))
    return (
        clean_tables.campaigns.select("campaign_id", "campaign_name", "budget")
        .join(estimates, "campaign_id", "right")
        .withColumn("cost_per_extra_acquisition", unit_cost)
    )
