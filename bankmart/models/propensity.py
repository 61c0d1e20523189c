"""Propensity models for message clicks and basic-to-premium saver upgrades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.models.features import (
    FeatureSpec,
    is_holdout,
    age_tenure_features,
    log_money,
)
from bankmart.models.linear import predict_probabilities
from bankmart.plans.clean import CleanTables, holds_product, summarise_customers
from bankmart.settings import BASIC_SAVER, DEFAULTS, PREMIUM_SAVER, Settings
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import is_click


def score_clicks(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Train on clean contacts with a known click status and score holdout customers' contacts."""
    labelled_contacts = contacts.filter(F.col("click_status").isin("yes", "no"))
    examples = labelled_contacts.join(customers, "customer_id").select(
        "customer_id",
        "campaign_id",
        "promotion_type",
        "preferred_channel",
        "age",
        "tenure",
        "income",
        is_click().alias("clicked"),
    )
    is_preferred = (F.col("promotion_type") == F.col("preferred_channel")).cast("int")
    features = FeatureSpec(
        {
            **age_tenure_features(),
            "income": log_money("income"),
            "is_preferred": is_preferred,
        },
        ["campaign_id", "promotion_type"],
    )
    return _score_holdout(examples, features, "clicked", "customer_id", "campaign_id")


def score_upgrades(basic_savers: DataFrame) -> DataFrame:
    """Train a model to predict ``upgraded`` from demographics and score holdout customers."""
    features = FeatureSpec(
        {**age_tenure_features(), "income": log_money("income")},
        ["city", "gender", "marital_status", "preferred_channel"],
    )
    examples = basic_savers.select(
        "customer_id", "upgraded", "age", "tenure", "income", *features.categories
    )
    return _score_holdout(examples, features, "upgraded", "customer_id")


def _score_holdout(
    examples: DataFrame, features: FeatureSpec, label_col: str, *id_cols: str
) -> DataFrame:
    dataset = materialize(examples)
    predictions = predict_probabilities(
        dataset.filter(~is_holdout()),
        dataset.filter(is_holdout()),
        features,
        F.col(label_col),
        2,
    )
    return predictions.select(*id_cols, label_col, F.col("chances")[1].alias("score"))


def click_propensity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the click probability of each contact sent to a holdout customer."""
    tables = CleanTables(spark, data_dir, settings)
    return score_clicks(tables.contacts, tables.customers)


def upgrade_propensity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each holdout basic saver also holds the premium saver."""
    holdings = CleanTables(spark, data_dir, settings).holdings
    saver_flags = holds_product(BASIC_SAVER).alias("is_basic_saver"), holds_product(
        PREMIUM_SAVER
    ).alias("upgraded")
    return score_upgrades(
        summarise_customers(holdings, settings, *saver_flags).filter("is_basic_saver")
    )
