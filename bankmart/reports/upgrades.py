"""Reports on customers who upgraded from the basic to the premium saver.

These reports read the raw holdings because they need each product's first acquisition date, and
the clean layer keeps only the latest version of a holding.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import calendar_months_between
from bankmart.operators.metrics import group_total
from bankmart.settings import BASIC_SAVER, DEFAULTS, PREMIUM_SAVER, Settings
from bankmart.sources.feeds import HOLDINGS
from bankmart.sources.tidy import normalize_feed, tidy_value

_SAVER_DATE_COLUMNS = {BASIC_SAVER: "basic_date", PREMIUM_SAVER: "premium_date"}


def first_acquired(
    raw_df: DataFrame, date_columns: Mapping[str, str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's earliest acquisition date for each product.

    ``date_columns`` maps product codes to output column names.
    """
    filtered_df = raw_df.filter(tidy_value("product_id", settings).isin(*date_columns))
    holdings = normalize_feed(
        filtered_df, settings, ["customer_id", "product_id", "acquisition_date"]
    )
    return holdings.groupBy("customer_id").agg(
        *(
            F.min(
                F.when(F.col("product_id") == product_id, F.col("acquisition_date"))
            ).alias(name)
            for product_id, name in date_columns.items()
        )
    )


def _is_upgrade() -> Column:
    return F.col("premium_date") > F.col("basic_date")


def ordered_upgrades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers who acquired the premium saver on a later date than the basic saver."""
    saver_dates = first_acquired(
        HOLDINGS.read(spark, data_dir), _SAVER_DATE_COLUMNS, settings
    )
    return saver_dates.filter(_is_upgrade()).withColumn(
        "days_to_upgrade", F.datediff("premium_date", "basic_date")
    )


def upgrade_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cumulative upgrade rate by month for each monthly cohort of basic savers."""
    saver_dates = first_acquired(
        HOLDINGS.read(spark, data_dir), _SAVER_DATE_COLUMNS, settings
    )
    months_to_upgrade = calendar_months_between(
        F.col("basic_date"), F.col("premium_date")
    )
    counts = (
        saver_dates.dropna(subset="basic_date")
        .groupBy(
            F.trunc("basic_date", "month").alias("cohort_month"),
            F.when(_is_upgrade(), months_to_upgrade).alias("months_after"),
        )
        .count()
        .withColumn("cohort_size", group_total("count", ["cohort_month"]))
    )
    running_total = F.sum("count").over(
        Window.partitionBy("cohort_month").orderBy("months_after")
    )
    return counts.dropna(subset="months_after").select(
        "cohort_month",
        "months_after",
        "cohort_size",
        F.col("count").alias("upgrades"),
        (running_total / F.col("cohort_size")).alias("cumulative_share"),
    )
