"""Imputation of customer incomes that are missing from all feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.models.features import (
    FeatureSpec,
    is_holdout,
    age_tenure_features,
    log_money,
)
from bankmart.models.linear import predict_value
from bankmart.plans.clean import CleanTables, holds_product
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.storage import materialize

_TOTAL_COLUMNS = ("total_assets", "total_liabilities")
_CATEGORICAL_COLUMNS = ("city", "gender", "marital_status")


def estimate_incomes(customers: DataFrame, product_flags: Sequence[str]) -> DataFrame:
    """Estimate income where it is missing, and for holdout customers to measure the error.

    The model is fitted on a log scale, so it predicts the typical income of similar customers and
    is not skewed by a few very high incomes.
    """
    is_train = F.col("income").isNotNull() & ~is_holdout()
    dataset = materialize(
        customers.select(
            "customer_id",
            "income",
            "age",
            "tenure",
            *_TOTAL_COLUMNS,
            *_CATEGORICAL_COLUMNS,
            *product_flags,
        )
    )
    features = FeatureSpec(
        {
            **age_tenure_features(),
            **{name: log_money(name) for name in _TOTAL_COLUMNS},
            **{name: F.col(name).cast("int") for name in product_flags},
        },
        _CATEGORICAL_COLUMNS,
    )
    log_income = F.asinh(F.col("income").cast("double"))
    predictions = predict_value(
        dataset.filter(is_train), dataset.filter(~is_train), features, log_income
    )
    return predictions.select(
        "customer_id", "income", F.sinh("estimate").alias("estimated_income")
    )


def income_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate missing incomes from the customer's profile, balances and products."""
    flags = {f"holds_{index}": code for index, code in enumerate(settings.products)}
    customers = CleanTables(spark, data_dir, settings).demographics(
        *(holds_product(code).alias(flag) for flag, code in flags.items())
    )
    return estimate_incomes(customers, list(flags))
