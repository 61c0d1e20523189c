"""Click engagement reports: clicker demographics, time to click and contact fatigue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.numbers import percentage
from bankmart.operators.cleaning import select_with_pushdown_barrier
from bankmart.operators.metrics import (
    count_matches_by_group,
    discrete_quantiles,
    group_total,
    mean_aggregates,
)
from bankmart.operators.skew import estimate_partitions_by_rows, get_shuffle_partitions
from bankmart.plans.clean import CleanTables
from bankmart.reports.customers import COHORT_MEASURES
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import (
    is_click,
    normalize_feed,
    normalize_clicks,
    tidy_column,
)


def deduplicate_messages(
    raw_contacts: DataFrame,
    settings: Settings = DEFAULTS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate by customer, campaign and send date; set ``is_clicked`` if any row is a click.

    Duplicates are rare, so map-side aggregation would hold each file split in memory for no gain.
    Rows are first shuffled into ``num_partitions`` partitions, with the send date included in the
    partition key to reduce skew from high-volume customers.
    """
    message_keys = ["customer_id", "campaign_id", "sent_date"]
    return (
        normalize_feed(raw_contacts, settings, message_keys, ["click_status"])
        .repartition(
            num_partitions or get_shuffle_partitions(raw_contacts),
            "customer_id",
            "sent_date",
        )
        .groupBy(*message_keys)
        .agg(F.bool_or(is_click()).alias("is_clicked"))
    )


def compute_fatigue_curve(
    messages: DataFrame,
    settings: Settings = DEFAULTS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute click rate by the customer's number of distinct messages in the lookback window.

    Pre-aggregating by customer and day limits each window partition to one row per calendar day.
    The explicit repartition to ``num_partitions`` stops AQE from coalescing the window's tasks.
    """
    daily_counts = count_matches_by_group(
        messages,
        ["customer_id", "sent_date"],
        F.col("is_clicked"),
        "contacts",
        "clicked",
    ).repartition(num_partitions or get_shuffle_partitions(messages), "customer_id")
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("sent_date"))
        .rangeBetween(-settings.response_days, -1)
    )
    return (
        daily_counts.withColumn(
            "prior_contacts",
            F.coalesce(F.sum("contacts").over(lookback_window), F.lit(0)),
        )
        .groupBy("prior_contacts")
        .agg(F.sum("contacts").alias("contacts"), F.sum("clicked").alias("clicked"))
        .withColumn("click_rate", F.col("clicked") / F.col("contacts"))
    )


def click_status_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count contacts and distinct customers by click status."""
    counts = materialize(
        CleanTables(spark, data_dir, settings)
        .responses.groupBy("click_status")
        .agg(
            F.count("*").alias("contacts"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return counts.withColumn(
        "share", F.col("contacts") / counts.agg(F.sum("contacts")).scalar()
    )


def clicker_gender_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each campaign's clicker gender distribution; unknown customers have a null gender."""
    tables = CleanTables(spark, data_dir, settings)
    return (
        tables.responses.filter(is_click())
        .join(tables.demographics(), "customer_id", "left")
        .groupBy("campaign_id", "gender")
        .agg(F.count("*").alias("clickers"))
        .withColumn(
            "share", F.col("clickers") / group_total("clickers", ["campaign_id"])
        )
    )


def clicker_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute click-through percentage and mean clicker age, tenure and income per campaign."""
    tables = CleanTables(spark, data_dir, settings)
    # Only clickers need a profile, so collapse non-clickers to one row per campaign before joining.
    clicker_id = F.when(is_click(), F.col("customer_id")).alias("customer_id")
    response_counts = tables.responses.groupBy("campaign_id", clicker_id).count()
    contact_count = F.sum("count")
    clicker_count = F.count("customer_id")
    campaign_metrics = (
        response_counts.join(tables.demographics(), "customer_id", "left")
        .groupBy("campaign_id")
        .agg(
            contact_count.alias("contacts"),
            clicker_count.alias("clickers"),
            percentage(clicker_count, contact_count).alias("click_through_ratio"),
            *mean_aggregates(*COHORT_MEASURES),
        )
    )
    campaign_names = tables.campaigns.select("campaign_id", "campaign_name")
    return campaign_names.join(campaign_metrics, "campaign_id", "right")


def click_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each campaign's mean, exact median and 90th percentile of days from send to click."""
    click_columns = ["customer_id", "campaign_id", "sent_date", "click_date"]
    delays = (
        normalize_clicks(CONTACTS.read(spark, data_dir), settings, click_columns)
        .distinct()
        .withColumn("days", F.datediff("click_date", "sent_date"))
        .filter(F.col("days") >= 0)
    )
    return discrete_quantiles(
        delays, ["campaign_id"], "days", {"median_days": 50, "p90_days": 90}
    ).withColumnsRenamed({"row_count": "click_count", "mean": "mean_days"})


def contact_fatigue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report click rate by the number of messages a customer recently received."""
    raw_contacts = CONTACTS.read(spark, data_dir)
    num_partitions = estimate_partitions_by_rows(raw_contacts)
    return compute_fatigue_curve(
        deduplicate_messages(raw_contacts, settings, num_partitions),
        settings,
        num_partitions,
    )


def reminder_response(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute first-click rate by message sequence number within each customer and campaign.

    Contacts are deduplicated to one message per customer, campaign and day. The first click is
    attributed to the message with the earliest click time, with ties broken by earliest send time.
    Messages sent after that click count as ``needless``. A click time that is null or precedes the
    send time is replaced with the send time.
    """
    window = Window.partitionBy("customer_id", "campaign_id")
    sent_time = F.col("sent_time")
    required_columns = ["customer_id", "campaign_id", "sent_time"]
    optional_columns = ["click_status", "click_time"]
    messages = (
        normalize_feed(
            CONTACTS.read(spark, data_dir), settings, required_columns, optional_columns
        )
        .groupBy(
            "customer_id", "campaign_id", sent_time.cast("date").alias("sent_date")
        )
        .agg(
            F.min(sent_time).alias("sent_time"),
            F.min(F.when(is_click(), F.greatest(sent_time, "click_time"))).alias(
                "click_time"
            ),
        )
    )
    click_sort_key = F.when(
        F.isnotnull("click_time"), F.struct("click_time", "sent_time")
    )
    numbered_messages = messages.withColumns(
        {
            "message_no": F.row_number().over(window.orderBy(sent_time)),
            "won": F.min(click_sort_key).over(window),
        }
    )
    counts = numbered_messages.groupBy("message_no").agg(
        F.count("*").alias("messages"),
        F.count_if(sent_time > F.col("won.click_time")).alias("needless"),
        F.count_if(sent_time == F.col("won.sent_time")).alias("first_clicks"),
    )
    eligible_count = F.col("messages") - F.col("needless")
    return counts.withColumn(
        "first_click_rate", F.try_divide("first_clicks", eligible_count)
    )


def send_time_response(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute click rate by send weekday (0 is Sunday) and hour, for send-time optimization.

    Contacts whose send date has no time component have a null hour. Exact duplicates are dropped.
    """
    contacts = select_with_pushdown_barrier(
        CONTACTS.read(spark, data_dir).distinct(),
        tidy_column("sent_time", settings),
        tidy_column("click_status", settings),
        F.col("sent_date").contains(":").alias("has_time"),
    )
    time_columns = {
        "day_of_week": F.dayofweek("sent_time") - 1,
        "sent_hour": F.when(F.col("has_time"), F.hour("sent_time")),
    }
    enriched = contacts.dropna(subset="sent_time").withColumns(time_columns)
    counts = count_matches_by_group(
        enriched, list(time_columns), is_click(), "contacts", "clicked"
    )
    return counts.withColumn("click_rate", F.col("clicked") / F.col("contacts"))
