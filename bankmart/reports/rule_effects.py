"""Impact reports for the cleaning rules, to review before changing a rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.numbers import WIDE_MONEY_TYPE, count_true
from bankmart.functions.text import null_if_token
from bankmart.operators.audit import union_all
from bankmart.operators.imputation import fill_with_mode, fill_within_group
from bankmart.plans.clean import CleanTables
from bankmart.plans.gold import StarSchema
from bankmart.plans.silver import (
    auto_date,
    build_holding_steps,
    label_products,
    listed_date,
    whole_amount,
)
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS, HOLDINGS, PROFILE_ATTRIBUTES
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import tidy_amount, tidy_column, tidy_date


def _cells(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return raw_df.select(F.explode(F.array(*columns)).alias("raw_text")).dropna()


def _count_raw_values(cells: DataFrame) -> DataFrame:
    return cells.groupBy("raw_text").agg(F.count("*").alias("cell_count"))


def parse_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare how silver holdings, silver contacts and the clean layer parse each date string."""
    holding_dates = _cells(
        HOLDINGS.read(spark, data_dir), ["acquisition_date", "dob", "join_date"]
    )
    contact_dates = _cells(CONTACTS.read(spark, data_dir), ["sent_date", "click_date"])
    text = F.col("raw_text")
    return _count_raw_values(holding_dates.union(contact_dates)).select(
        "*",
        listed_date(text).alias("listed_date"),
        auto_date(text).alias("auto_date"),
        tidy_date(text).alias("tidy_date"),
    )


def parse_amounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare how the silver and clean layers parse each amount string in the holdings."""
    columns = ["total_account_balance", "total_liabilities", "income"]
    text = F.col("raw_text")
    return _count_raw_values(
        _cells(HOLDINGS.read(spark, data_dir), columns)
    ).withColumns(
        {"whole_amount": whole_amount(text), "tidy_amount": tidy_amount(text)}
    )


def map_product_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each raw product code in the catalogue to reveal unmapped codes."""
    code_counts = (
        HOLDINGS.read(spark, data_dir)
        .groupBy(F.trim("product_id").alias("product_id"))
        .count()
    )
    return label_products(code_counts, settings).select(
        "product_id", "product_type", "product_name", F.col("count").alias("row_count")
    )


def fill_missing_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute raw holdings' profiles from the customer's other rows, then the channel by mode."""
    columns = ["customer_id", "product_id", *PROFILE_ATTRIBUTES]
    null_count = count_true(map(F.isnull, PROFILE_ATTRIBUTES))
    return (
        HOLDINGS.read(spark, data_dir)
        .select(*(tidy_column(name, settings) for name in columns))
        .transform(materialize)
        .withColumn("gaps_before", null_count)
        .transform(fill_within_group, "customer_id", PROFILE_ATTRIBUTES)
        .transform(fill_with_mode, "preferred_channel")
        .select(*columns, (F.col("gaps_before") - null_count).alias("filled_cells"))
    )


def silver_step_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the holdings, missing ids and null or junk profile cells after each silver step."""
    df = HOLDINGS.read(spark, data_dir)
    step_counts = []
    profile_values = (
        null_if_token(F.trim(name), settings.junk) for name in PROFILE_ATTRIBUTES
    )
    metrics = (
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("customer_id")).alias("missing_ids"),
        F.zeroifnull(F.sum(count_true(map(F.isnull, profile_values)))).alias(
            "profile_gaps"
        ),
    )
    for step_no, (name, step) in enumerate(
        build_holding_steps(settings).items(), start=1
    ):
        df = step(df)
        step_columns = F.lit(step_no).alias("step_no"), F.lit(name).alias("step")
        step_counts.append(df.select(*step_columns, *metrics))
    return union_all(step_counts)


def cleaning_rule_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the gold customer dimension with the clean layer and classify each mismatch."""
    gold_df = (
        StarSchema(spark, data_dir, settings)["dim_customer"]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("old_rows"),
            F.max("total_assets").cast(WIDE_MONEY_TYPE).alias("old_assets"),
        )
    )
    customers = CleanTables(spark, data_dir, settings).demographics()
    clean_df = customers.select(
        "customer_id",
        F.lit(True).alias("is_clean"),
        F.col("total_assets").alias("new_assets"),
    )
    difference = (
        F.when(F.isnull("old_rows"), "added")
        .when(F.isnull("is_clean"), "removed")
        .when(F.col("old_rows") > 1, "merged")
        .when(~F.col("old_assets").eqNullSafe(F.col("new_assets")), "assets")
    )
    return (
        gold_df.join(clean_df, "customer_id", "full")
        .select(
            "customer_id",
            difference.alias("difference"),
            F.zeroifnull("old_rows").alias("old_rows"),
            "old_assets",
            "new_assets",
        )
        .dropna(subset="difference")
    )
