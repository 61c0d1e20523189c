"""Top-down forecast of next month's acquisitions per product and city.

Monthly counts per city are mostly noise, while product totals are more stable. Each total is
therefore forecast with Brown's double exponential smoothing, which tracks the recent level and
trend, and then allocated to cities by their share over a much longer history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.joins import skew_aware_join
from bankmart.operators.metrics import group_total
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.storage import materialize

BACKTEST_MONTHS = 12

# Monthly decay factors (a month's weight relative to the next) for product totals and city shares.
_LEVEL_DECAY = 0.4
_SHARE_DECAY = 0.9


def forecast_months(monthly_counts: DataFrame, today: date) -> DataFrame:
    """Forecast next month and each backtest month, using only ``count`` from earlier months."""
    next_month = F.add_months(F.trunc(F.lit(today), "month"), 1)
    target_months = F.array(
        *(F.add_months(next_month, -offset) for offset in range(BACKTEST_MONTHS + 1))
    )
    count = F.col("count")
    lag = F.months_between("month_start", "month")

    def exp_smooth(value: Column, decay: float) -> Column:
        return F.sum(F.when(lag > 0, value * (1 - decay) * F.pow(decay, lag - 1)))

    smoothed = exp_smooth(count, _LEVEL_DECAY)
    double_smoothed = exp_smooth(count * lag * (1 - _LEVEL_DECAY), _LEVEL_DECAY)
    group_keys = ["product_id", "month_start"]
    share = F.try_divide("weight", group_total("weight", group_keys))
    return (
        monthly_counts.withColumn("month_start", F.explode(target_months))
        .groupBy("product_id", "city", "month_start")
        .agg(
            F.sum(F.when(lag == 0, count).otherwise(0)).alias("actual"),
            (smoothed + (smoothed - double_smoothed) / _LEVEL_DECAY).alias("level"),
            exp_smooth(count, _SHARE_DECAY).alias("weight"),
        )
        .filter(F.isnotnull("weight"))
        .withColumns(
            {
                "actual": F.when(F.col("month_start") < next_month, F.col("actual")),
                "forecast": F.greatest(
                    group_total("level", group_keys) * share, F.lit(0.0)
                ),
            }
        )
        .drop("level", "weight")
    )


def acquisition_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next month's acquisitions per product and city, with a year of backtests."""
    portfolios = CleanTables(spark, data_dir, settings).portfolios
    holdings = materialize(
        portfolios["customer_id", "product_id", "acquisition_date", "city"]
    )
    cities = holdings.groupBy("customer_id").agg(F.min("city").alias("city"))
    acquisitions = holdings.drop("city").filter(
        F.col("acquisition_date") <= settings.today
    )
    month = F.trunc("acquisition_date", "month").alias("month")
    monthly_counts = (
        skew_aware_join(acquisitions, cities, ["customer_id"])
        .groupBy("product_id", "city", month)
        .count()
    )
    return forecast_months(monthly_counts, settings.today)
