"""Periodic snapshot fact table of month-end customer metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import calendar_months_between
from bankmart.operators.audit import union_all
from bankmart.operators.cleaning import drop_missing
from bankmart.operators.skew import estimate_partitions_by_size, get_shuffle_partitions
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS
from bankmart.sources.storage import materialize, use_small_splits
from bankmart.sources.tidy import normalize_feed, normalize_clicks
from bankmart.sources.warehouse import Layer

FIRST_MONTH = date(2023, 1, 1)

# Maps each event type to its count column.
_EVENT_COUNT_COLUMNS = {
    "acquisition": "products_acquired",
    "contact": "contacts",
    "click": "clicks",
}


def build_month_end_snapshots(
    customers: DataFrame,
    events: DataFrame,
    start_date: date,
    end_date: date,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per customer and month from ``start_date`` to ``end_date``.

    Customers appear from the month of their earliest ``join_date``. ``events`` needs ``day`` and
    ``kind`` columns. Events are counted per month, with earlier ones rolled into an opening month 0,
    so the number of months bounds each window partition. Inactive months are gap-filled last to
    avoid buffering or sorting them. The explicit ``num_partitions`` prevents AQE coalescing.
    """
    opening_month = F.add_months(F.trunc(F.lit(start_date), "month"), -1)
    num_months = (
        12 * (end_date.year - start_date.year) + end_date.month - start_date.month + 1
    )
    event_type = F.col("kind")
    event_date = F.col("day")
    month_index = F.col("month")
    valid_events = drop_missing(events, ["customer_id"]).filter(
        event_date <= F.last_day(F.lit(end_date))
    )
    # These rows have no event date, so they give every customer a row in month 0.
    seed_rows = customers.select(
        "customer_id", "join_date", F.lit(True).alias("is_customer")
    )
    first_month = F.greatest(
        calendar_months_between(opening_month, F.min("join_date")), F.lit(1)
    )
    monthly_activity = (
        valid_events.unionByName(seed_rows, allowMissingColumns=True)
        .repartition(num_partitions or get_shuffle_partitions(events), "customer_id")
        .withColumn(
            "month",
            F.greatest(calendar_months_between(opening_month, event_date), F.lit(0)),
        )
        .groupBy("customer_id", month_index)
        .agg(
            *(
                F.count_if(event_type == name).alias(column)
                for name, column in _EVENT_COUNT_COLUMNS.items()
            ),
            F.max(F.when(event_type == "click", event_date)).alias("last_click"),
            F.when(F.bool_or("is_customer"), first_month).alias("first_month"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(month_index)
    # Carry totals forward to the next active month. Unknown customers (null first_month) are dropped.
    month_ranges = monthly_activity.withColumns(
        {
            "products_held": F.sum("products_acquired").over(customer_window),
            "last_click": F.max("last_click").over(customer_window),
            "first_month": F.max("first_month").over(customer_window),
            "until": F.lead(month_index, 1, num_months + 1).over(customer_window) - 1,
        }
    ).filter(F.col("first_month") <= F.col("until"))
    filled_df = month_ranges.withColumn(
        "shown", F.explode(F.sequence(F.greatest(month_index, "first_month"), "until"))
    )
    month_end = F.last_day(F.add_months(opening_month, "shown"))
    is_active = F.col("shown") == month_index
    return filled_df.select(
        "customer_id",
        month_end.alias("month_end"),
        "products_held",
        *(
            F.when(is_active, F.col(name)).otherwise(0).alias(name)
            for name in _EVENT_COUNT_COLUMNS.values()
        ),
        F.datediff(month_end, "last_click").alias("days_since_click"),
    )


def customer_month_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write month-end snapshots of each customer's product and campaign response metrics."""
    portfolios = CleanTables(spark, data_dir, settings).portfolios
    with use_small_splits(spark):
        holdings = materialize(
            portfolios.select("customer_id", "acquisition_date", "join_date")
        )
    raw = CONTACTS.read(spark, data_dir)
    keys = ["customer_id", "campaign_id"]
    num_partitions = estimate_partitions_by_size(raw, holdings)

    def deduplicate(df: DataFrame) -> DataFrame:
        # Duplicates are rare, so map-side deduplication would hold entire input splits in memory.
        return df.repartition(num_partitions, *df.columns).distinct()

    event_sources = (
        ("acquisition", holdings, "acquisition_date"),
        (
            "contact",
            deduplicate(normalize_feed(raw, settings, [*keys, "sent_date"])),
            "sent_date",
        ),
        (
            "click",
            deduplicate(normalize_clicks(raw, settings, [*keys, "click_date"])),
            "click_date",
        ),
    )
    events = union_all(
        df.select(
            "customer_id",
            F.lit(event_type).alias("kind"),
            F.col(date_column).alias("day"),
        )
        for event_type, df, date_column in event_sources
    )
    customers = holdings.select("customer_id", "join_date")
    snapshot = build_month_end_snapshots(
        customers, events, FIRST_MONTH, settings.today, num_partitions
    )
    return Layer(spark, settings.warehouse, "history").replace(
        "customer_months", snapshot
    )
