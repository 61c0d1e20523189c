"""Next-best-product recommendations for each customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.models.features import (
    FeatureSpec,
    is_holdout,
    age_tenure_features,
    log_money,
)
from bankmart.models.linear import predict_probabilities
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.storage import materialize

_CATEGORICAL_COLUMNS = ("city", "gender", "marital_status")


def recommend_products(customers: DataFrame, catalogue: Sequence[str]) -> DataFrame:
    """Recommend a product each customer does not hold, given their sorted catalogue ``products``.

    Training is leave-one-out: each of a customer's products is masked in turn and predicted from
    their remaining products and demographics. Holdout customers have one product masked in the same
    way, so accuracy can be measured by comparing ``hidden_product`` with the recommendation.
    """
    dataset = materialize(
        customers.select(
            "customer_id", "products", "age", "tenure", "income", *_CATEGORICAL_COLUMNS
        )
    )
    num_products = F.size("products")
    product_codes = F.lit(list(catalogue))
    visible_products = F.array_except("products", F.array("hidden_product"))
    train_df = (
        dataset.filter(~is_holdout() & (num_products >= 2))
        .withColumn("hidden_product", F.explode("products"))
        .withColumn("visible", visible_products)
    )
    mask_seed = F.regexp_extract("customer_id", "([0-9]*)[0-9]$", 1).try_cast("bigint")
    hidden_product = F.get(
        "products", (F.zeroifnull(mask_seed) % num_products).cast("int")
    )
    scoring_df = (
        dataset.withColumn(
            "hidden_product", F.when(is_holdout() & (num_products >= 2), hidden_product)
        )
        .withColumn("visible", visible_products)
        .filter(F.size("visible").between(1, len(catalogue) - 1))
    )
    product_flags = [F.array_contains("visible", code) for code in catalogue]
    features = FeatureSpec(
        {
            **age_tenure_features(),
            "income": log_money("income"),
            **{
                f"has_{index}": flag.cast("int")
                for index, flag in enumerate(product_flags)
            },
        },
        _CATEGORICAL_COLUMNS,
    )
    label = F.array_position(product_codes, F.col("hidden_product")) - 1
    candidates = (
        F.when(
            ~product_flags[index],
            F.struct(F.col("chances")[index], F.lit(code).alias("code")),
        )
        for index, code in enumerate(catalogue)
    )
    return predict_probabilities(
        train_df, scoring_df, features, label, len(catalogue)
    ).select(
        "customer_id",
        "hidden_product",
        F.array_max(F.array(*candidates))["code"].alias("recommended_product"),
    )


def next_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend to each customer the catalogue product they are most likely to add."""
    catalogue = sorted(settings.products)
    catalogue_product = F.when(F.col("product_id").isin(catalogue), F.col("product_id"))
    customers = CleanTables(spark, data_dir, settings).demographics(
        F.sort_array(F.collect_list(catalogue_product)).alias("products")
    )
    return recommend_products(customers, catalogue)
