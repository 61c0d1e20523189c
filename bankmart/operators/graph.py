"""Connected components using alternating small-star and large-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.joins import skew_aware_join
from bankmart.sources.storage import Scratch


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node, ``root``. Roots have no row."""
    oriented_edges = input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with Scratch(input_edges.sparkSession) as scratch:
        edges = scratch.store(oriented_edges.distinct())
        while not _is_star_forest(edges):
            previous_edges, edges = edges, scratch.store(
                _large_star(_small_star(edges))
            )
            scratch.release(previous_edges)
        return scratch.keep(edges)


def _find_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to that node's minimum root."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_aware_join(edges, _find_min_roots(edges), ["node"]).select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's own minimum root, if there is one."""
    min_roots = _find_min_roots(edges).withColumnRenamed("node", "root")
    return (
        skew_aware_join(edges, min_roots, ["root"])
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
