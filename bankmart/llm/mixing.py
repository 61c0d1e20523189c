"""Mix sources to target weights by capped water-filling, using only built-in Spark functions.

Each source is allocated a share of the budget proportional to its weight. Allocations are capped at
``max_epochs`` passes over the source, and the excess is redistributed to the other sources. Every
document is included once per full epoch, and a seeded sample fills the remaining partial epoch.

The sampling plan has one row per source and is built from sizes alone, without shuffling texts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.columns import named, with_fields
from bankmart.operators.joins import skew_aware_join, unique_column_name
from bankmart.sources.storage import Scratch, materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, plus ``source_size`` and ``target``.

    The total size of a source's copies is within half a document of its target. No document has
    more than ``ceil(max_epochs)`` copies. The result is deterministic for the same rows and seed.

    A null source is treated as its own source. Null or negative sizes count as 0. A source with no
    positive weight or zero total size gets target 0 and no copies. Rows with the same ID, including
    null, are counted separately but sampled together. If the capped sources cannot fill the budget,
    the mix is smaller than the budget. Empty input produces empty output.

    Args:
        weights: Mapping from source to relative weight, or a DataFrame with ``source`` and
            ``weight`` columns. Weights of duplicate sources are summed.
        budget: Target size of the mix in units of ``size_col``. Defaults to the total input size.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive, and the budget must not be negative"
        )
    spark = docs.sparkSession
    source_key = _source_key(named(source_col))
    size = F.greatest(named(size_col).cast("long"), F.lit(0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), named(id_col)), 11) / float(
        2**53
    )
    with Scratch(spark) as scratch:
        doc_sizes = scratch.store(
            docs.select(source_key, size, draw).toDF("source", "size", "draw")
        )
        source_totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        sources = scratch.store(_with_weights(source_totals, weights))
        targets = _allocate_targets(sources, budget, max_epochs)
        plan = materialize(
            targets.join(
                _compute_sampling_cutoffs(doc_sizes, targets), "source", "left"
            )
        )

    key_col = unique_column_name("source_key", docs)
    plan_col = unique_column_name("plan", docs)
    plan = plan.select(F.col("source").alias(key_col), F.struct("*").alias(plan_col))
    source_plan = F.col(plan_col)
    is_sampled = F.coalesce(draw <= source_plan["cutoff"], F.lit(False))
    output_fields = F.struct(
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        (source_plan["epochs"] + is_sampled.cast("long")).alias("copies"),
    )
    joined = skew_aware_join(docs.withColumn(key_col, source_key), plan, [key_col])
    return with_fields(joined, output_fields).drop(key_col, plan_col)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a 1-based ``epoch`` column."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return mixed_docs.withColumn("epoch", F.explode(epochs))


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last.

    Sources are ranked within sorted partitions, so this scales to any number of sources.
    """
    sorted_sources = materialize(
        docs.select(named(source_col).cast("string").alias("source"))
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_sources.groupBy("part").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    preceding_rows = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = partition_stats.select(
        "part", (preceding_rows - F.col("first")).alias("shift")
    )
    weight_index = ((F.col("serial") + F.col("shift")) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return sorted_sources.join(F.broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def _source_key(source: Column) -> Column:
    """Encode a source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _with_weights(sources: DataFrame, weights: DataFrame | Mapping) -> DataFrame:
    if not isinstance(weights, DataFrame):
        pairs = F.arrays_zip(
            F.lit(list(weights)).cast("array<string>").alias("source"),
            F.lit(list(weights.values())).cast("array<double>").alias("weight"),
        )
        weights = sources.sparkSession.range(1).select(F.inline(pairs))
    source_weights = weights.groupBy(_source_key(F.col("source")).alias("source")).agg(
        F.sum(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    weighted_sources = sources.join(source_weights, "source", "left")
    return weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _allocate_targets(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` size, split into full ``epochs`` and a ``remainder``.

    The water-filling level is the allocated size per unit of weight. It increases with each
    iteration that caps more sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap, level = size * float(max_epochs), 0.0
    total_budget = F.sum(size) if budget is None else F.lit(float(budget))
    while True:
        is_capped = cap <= weight * level
        remaining = total_budget - F.sum(F.when(is_capped, cap).otherwise(0.0))
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(cap, weight * level)
    epochs = F.floor(F.zeroifnull(F.try_divide(target, size)))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": target - epochs * size}
    )


def _compute_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's ``draw`` cutoff that brings the sampled size closest to its remainder.

    A cumulative sum over an entire source would run in a single task. To avoid this, the draws of a
    source with n documents are split into sqrt(n) buckets (``slot``), and only the boundary bucket,
    where the cumulative size reaches the remainder, is evaluated per draw.
    """
    remainders = targets.filter(F.col("remainder") > 0).select(
        "source", "documents", "remainder"
    )
    bucketed = skew_aware_join(doc_sizes, remainders, ["source"], "inner").withColumn(
        "slot", F.floor(F.col("draw") * F.ceil(F.sqrt("documents")))
    )
    size = F.col("size")
    remaining_size = F.col("missing")
    boundary_buckets = (
        bucketed.groupBy("source", "documents", "remainder", "slot")
        .agg(F.sum(size).alias("size"), F.max("draw").alias("top"))
        .withColumns(
            {
                "missing": F.col("remainder") - _cumulative_size_before("slot"),
                "floor": F.lag("top").over(
                    Window.partitionBy("source").orderBy("slot")
                ),
            }
        )
        .filter((remaining_size > 0) & (remaining_size <= size))
        .select("source", "slot", "missing", "floor")
    )
    return (
        bucketed.join(boundary_buckets, ["source", "slot"])
        .groupBy("source", "missing", "floor", "draw")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "taken",
            F.when(
                _cumulative_size_before("draw") + size / 2 < remaining_size,
                F.col("draw"),
            ),
        )
        .groupBy("source")
        .agg(F.max(F.greatest("floor", "taken")).alias("cutoff"))
    )


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - F.col(
        "size"
    )
