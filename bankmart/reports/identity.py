"""Customer identity resolution, matching on upper-cased name and date of birth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.graph import connected_components
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.matching import find_one_edit_matches
from bankmart.plans.clean import CleanTables, holds_product
from bankmart.settings import BASIC_SAVER, DEFAULTS, PREMIUM_SAVER, Settings
from bankmart.sources.feeds import HOLDINGS
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import normalize_feed

_PERSON_KEY = ["match_name", "date_of_birth"]


def sightings(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count raw holdings by name, date of birth and customer id, including null ids."""
    return (
        normalize_feed(raw_df, settings, _PERSON_KEY, ["customer_id"])
        .groupBy(*_PERSON_KEY, "customer_id")
        .count()
    )


def find_exact_id_matches(id_counts: DataFrame) -> DataFrame:
    """Find candidates for missing customer ids by exact match on name and date of birth."""
    return (
        id_counts.groupBy(*_PERSON_KEY)
        .agg(
            F.sum(F.when(F.col("customer_id").isNull(), F.col("count"))).alias(
                "missing_rows"
            ),
            F.count("customer_id").alias("candidate_ids"),
            F.min("customer_id").alias("recovered_id"),
        )
        .dropna(subset="missing_rows")
    )


def find_fuzzy_id_matches(id_counts: DataFrame) -> DataFrame:
    """Find candidate ids where exact matching fails: same date of birth, name one edit away."""
    unmatched_df = (
        find_exact_id_matches(id_counts)
        .filter(F.col("candidate_ids") == 0)
        .select(*_PERSON_KEY)
    )
    identified_df = id_counts.dropna(subset="customer_id").drop("count")
    name_matches = find_one_edit_matches(
        unmatched_df, identified_df, "match_name", ["date_of_birth"]
    )
    candidates = skew_aware_join(
        identified_df.withColumnRenamed("match_name", "neighbour"),
        name_matches,
        ["neighbour", "date_of_birth"],
        "inner",
    )
    return (
        unmatched_df.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*_PERSON_KEY)
        .agg(
            F.count_distinct("customer_id").alias("candidate_ids"),
            F.min("customer_id").alias("recovered_id"),
        )
    )


def cluster_ids(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each customer id with its cluster id (the lowest linked id) and cluster size.

    Ids that share a name and date of birth are linked to the lowest of them rather than pairwise,
    which gives the same connected components with one edge per id.
    """
    aliases = materialize(
        normalize_feed(raw_df, settings, ["customer_id"], _PERSON_KEY).distinct()
    )
    matchable_df = aliases.dropna()
    shared_keys = (
        matchable_df.groupBy(*_PERSON_KEY)
        .agg(F.min("customer_id").alias("lowest_id"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    components = connected_components(
        skew_aware_join(matchable_df, shared_keys, _PERSON_KEY, "inner"),
        "customer_id",
        "lowest_id",
    )
    sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    clusters = skew_aware_join(components, sizes, ["root"]).unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    return (
        aliases.select("customer_id")
        .distinct()
        .join(clusters.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def recover_customer_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report missing customer ids recoverable by name and date of birth, and ambiguous matches."""
    return find_exact_id_matches(sightings(HOLDINGS.read(spark, data_dir), settings))


def fuzzy_id_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recover the customer ids that exact matching misses because the name has one typo."""
    return find_fuzzy_id_matches(
        materialize(sightings(HOLDINGS.read(spark, data_dir), settings))
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the customer ids that belong to one person, following matches transitively."""
    return cluster_ids(HOLDINGS.read(spark, data_dir), settings)


def split_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate holdings for people with multiple ids, which dashboard tiles count separately.

    ``hidden_upgrade`` flags people who hold both saver products, but never under the same id.
    """
    customers = CleanTables(spark, data_dir, settings).demographics(
        holds_product(BASIC_SAVER).alias("basic"),
        holds_product(PREMIUM_SAVER).alias("premium"),
    )
    has_basic = F.col("basic")
    has_premium = F.col("premium")
    is_hidden_upgrade = (
        F.bool_or(has_basic)
        & F.bool_or(has_premium)
        & ~F.bool_or(has_basic & has_premium)
    )
    return (
        cluster_ids(HOLDINGS.read(spark, data_dir), settings)
        .filter(F.col("cluster_size") > 1)
        .join(customers, "customer_id")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("customer_ids"),
            F.sum("total_assets").alias("total_assets"),
            F.sum("total_liabilities").alias("total_liabilities"),
            is_hidden_upgrade.alias("hidden_upgrade"),
        )
        .filter(F.col("customer_ids") > 1)
    )
