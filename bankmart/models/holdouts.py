"""Incremental lift of campaign messages, measured against randomised holdouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.dates import period_of
from bankmart.operators.audit import union_all
from bankmart.operators.joins import skew_aware_join
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS, HOLDOUTS
from bankmart.sources.tidy import normalize_feed

# Source feed and message date column for each experiment arm.
_ARMS = {"sent": (CONTACTS, "sent_date"), "withheld": (HOLDOUTS, "planned_date")}


def flag_conversions(
    messages: DataFrame, holdings: DataFrame, within_days: int
) -> DataFrame:
    """Add ``is_followed``: whether an acquisition occurs 0 to ``within_days`` days after ``day``.

    Acquisition dates are bucketed by customer and period of ``within_days`` days, and each bucket
    also includes the next period's dates. A bucket therefore spans at most two periods, and each
    message joins to only one bucket.
    """
    period = period_of("acquisition_date", within_days)
    acquisition_buckets = (
        holdings.withColumn("period", F.explode(F.array(period - 1, period)))
        .groupBy("customer_id", "period")
        .agg(F.collect_set("acquisition_date").alias("days"))
    )
    is_converted = F.exists(
        "days", lambda day: F.datediff(day, "day").between(0, within_days)
    )
    bucketed_messages = messages.withColumn("period", period_of("day", within_days))
    return skew_aware_join(
        bucketed_messages, acquisition_buckets, ["customer_id", "period"]
    ).select(*messages.columns, is_converted.eqNullSafe(True).alias("is_followed"))


def holdout_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the conversion rates of sent and withheld messages for each campaign.

    Messages dated up to today are deduplicated by customer, campaign and day within each arm.
    ``lift`` is the difference between the two rates, or null if either arm is empty. It measures
    the marginal effect of one message, since the same customers may have received others. The
    standard error assumes messages are independent.
    """
    messages = union_all(
        normalize_feed(
            feed.read(spark, data_dir),
            settings,
            ["customer_id", "campaign_id", date_col],
        )
        .withColumnRenamed(date_col, "day")
        .withColumn("arm", F.lit(arm))
        for arm, (feed, date_col) in _ARMS.items()
    )
    messages_to_date = messages.filter(F.col("day") <= settings.today).distinct()
    holdings = CleanTables(spark, data_dir, settings).portfolios
    counts = (
        F.count_if((F.col("arm") == arm) & condition).alias(name)
        for arm in _ARMS
        for name, condition in (
            (arm, F.lit(True)),
            (f"{arm}_followed", F.col("is_followed")),
        )
    )
    rates = {arm: F.try_divide(f"{arm}_followed", arm) for arm in _ARMS}
    variance = sum(F.try_divide(rate * (1 - rate), arm) for arm, rate in rates.items())
    return (
        flag_conversions(messages_to_date, holdings, settings.response_days)
        .groupBy("campaign_id")
        .agg(*counts)
        .withColumn("lift", rates["sent"] - rates["withheld"])
        .withColumn("standard_error", F.sqrt(variance))
    )
