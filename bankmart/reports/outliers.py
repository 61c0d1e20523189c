"""Outlier detection for amounts that parse successfully and are not sentinel values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.numbers import WIDE_MONEY_TYPE
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.metrics import amount_quantiles
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import BALANCE_COLUMNS
from bankmart.sources.storage import materialize
from bankmart.sources.warehouse import Layer

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3


def find_outlier_amounts(holdings: DataFrame) -> DataFrame:
    """Return amounts in clean holdings outside the Tukey fences for their product and column."""
    group_keys = ["product_id", "column_name"]
    amount = F.col("amount")
    cells = holdings.unpivot(
        ["customer_id", "product_id"],
        [*BALANCE_COLUMNS, "income"],
        "column_name",
        "amount",
    )
    amounts = materialize(cells.filter(amount.isNotNull()))
    margin = IQR_MULTIPLIER * (F.col("upper") - F.col("lower"))
    bounds = amount_quantiles(
        amounts, group_keys, "amount", {"lower": 25, "upper": 75}
    ).select(
        *group_keys,
        (F.col("lower") - margin).cast(WIDE_MONEY_TYPE).alias("lower_limit"),
        (F.col("upper") + margin).cast(WIDE_MONEY_TYPE).alias("upper_limit"),
    )
    return (
        skew_aware_join(amounts, materialize(bounds), group_keys, "inner")
        .filter(~amount.between(F.col("lower_limit"), F.col("upper_limit")))
        .select(*amounts.columns, "lower_limit", "upper_limit")
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine the balances, liabilities and incomes that are outliers for their product."""
    outliers = find_outlier_amounts(CleanTables(spark, data_dir, settings).portfolios)
    return Layer(spark, settings.warehouse, "quarantine").replace("amounts", outliers)
