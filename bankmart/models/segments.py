"""Customer segments for campaign planning."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.numbers import count_true
from bankmart.models.features import compute_summary_stats, warn_if_max_iter_reached
from bankmart.operators.metrics import mean_aggregates
from bankmart.operators.skew import get_shuffle_partitions
from bankmart.plans.clean import CleanTables
from bankmart.plans.layers import LayerTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import HOLDINGS
from bankmart.sources.storage import materialize

NUM_SEGMENTS = 6
SEGMENT_FEATURES = ("age", "tenure", "income", "total_assets", "total_liabilities")

_MAX_PASSES = 40


def assign_segments(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster cleaned customers with k-means on standardised features.

    The output retains the unscaled features. Segments are numbered from 1 in ascending order of
    centroid assets. Customers with a missing feature get a null segment.
    """
    is_complete = (count_true(map(F.isnull, SEGMENT_FEATURES)) == 0).alias(
        "is_complete"
    )
    features_df = materialize(
        customers.select("customer_id", *SEGMENT_FEATURES, is_complete)
    )
    complete_df = features_df.filter("is_complete")
    feature_stats = compute_summary_stats(complete_df, map(F.col, SEGMENT_FEATURES))
    if not feature_stats[0].count:
        return features_df.withColumn("segment", F.lit(None).cast("int"))
    scaled_features = {
        name: stats.standardize(F.col(name))
        for name, stats in zip(SEGMENT_FEATURES, feature_stats)
    }
    # Initial centroids are sampled per partition, so fix partitioning and order for reproducibility.
    partitioned_df = complete_df.repartition(
        get_shuffle_partitions(complete_df), "customer_id"
    )
    training_df = partitioned_df.sortWithinPartitions("customer_id").withColumns(
        scaled_features
    )
    # Spark's block solver fails if all points are identical; the row solver returns one cluster.
    k_means = KMeans(
        k=num_segments, maxIter=_MAX_PASSES, tol=0.02, seed=1, solver="row"
    )
    model = k_means.fit(
        training_df.withColumn("features", array_to_vector(F.array(*SEGMENT_FEATURES)))
    )
    warn_if_max_iter_reached("k-means", model.summary.numIter, _MAX_PASSES)
    scoring_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features.values()))
    )
    centroid_assets = [
        centroid[SEGMENT_FEATURES.index("total_assets")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_assets = sorted(
        range(len(centroid_assets)), key=centroid_assets.__getitem__
    )
    segment_id = F.array_position(F.lit(clusters_by_assets), F.col("prediction")).cast(
        "int"
    )
    return model.transform(scoring_df).select(
        *features_df.columns, F.when(F.col("is_complete"), segment_id).alias("segment")
    )


class SegmentTables(LayerTables):
    """Persisted customer segment assignments, shared by all segment reports."""

    layer_name = "models"
    build_order = (["segments"],)
    feeds_of = {"segments": [HOLDINGS]}
    dated = {"segments"}

    @property
    def assignment(self) -> DataFrame:
        """Each customer's features and segment. The model is refitted only if its inputs change."""
        self.ensure_stored()
        return self["segments"]

    def _derive(self, table: str) -> DataFrame:
        clean_tables = CleanTables(self._spark, self._data_dir, self.settings)
        return assign_segments(clean_tables.demographics())


def customer_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign customers to one of six segments by age, tenure, income, assets and liabilities."""
    assignments = SegmentTables(spark, data_dir, settings).assignment
    return assignments.select("customer_id", "is_complete", "segment")


def segment_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customer count and feature means for each segment."""
    assignments = SegmentTables(spark, data_dir, settings).assignment
    return assignments.groupBy("segment").agg(
        F.count("*").alias("customers"), *mean_aggregates(*SEGMENT_FEATURES)
    )
