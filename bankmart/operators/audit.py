"""Post-load data quality checks. Each returns its results as rows instead of failing the job."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL_TOTAL_TYPE = "decimal(28,2)"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def count_table_rows(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Return the name and ``row_count`` of each table, including empty tables."""
    return union_all(
        df.select(F.lit(name).alias(label), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type, row count and null count of every column in each table."""
    return union_all(_describe_table(name, df) for name, df in tables.items())


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def reconcile(
    source: DataFrame,
    target: DataFrame,
    control_totals: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Compare named (source, target) aggregate pairs, returning one row per control total."""
    sides = {"source_total": source, "target_total": target}
    totals_df = union_all(
        sides[side]
        .agg(*(F.zeroifnull(total).cast(_CONTROL_TOTAL_TYPE) for total in aggregates))
        .toDF(*control_totals)
        .unpivot([], None, "measure", "total")
        .withColumn("side", F.lit(side))
        for side, aggregates in zip(sides, zip(*control_totals.values()))
    )
    return (
        totals_df.groupBy("measure")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("total"))).alias(side)
                for side in sides
            )
        )
        .withColumn(
            "difference",
            (F.col("target_total") - F.col("source_total")).cast(_CONTROL_TOTAL_TYPE),
        )
    )


def count_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row with both table versions' row counts and the number of rows added and removed.

    Rows are compared on all columns with null-safe equality. Duplicates are counted individually.
    """
    tagged_df = before_df.withColumn("_is_new", F.lit(False)).unionByName(
        after_df.withColumn("_is_new", F.lit(True))
    )
    occurrence_counts = tagged_df.groupBy(*before_df.columns).agg(
        F.count_if(~F.col("_is_new")).alias("_old"), F.count_if("_is_new").alias("_new")
    )
    old_count = F.col("_old")
    new_count = F.col("_new")
    metrics = {
        "rows_before": old_count,
        "rows_after": new_count,
        "rows_added": new_count - F.least(old_count, new_count),
        "rows_removed": old_count - F.least(old_count, new_count),
    }
    return occurrence_counts.agg(
        *(F.zeroifnull(F.sum(count)).alias(name) for name, count in metrics.items())
    )


def audit_primary_key(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Return one row counting total rows, null keys and duplicates beyond each key's first row."""
    return _summarise_key_audit(
        table_name, key, df.groupBy(key).count(), F.col("count") - 1
    )


def audit_foreign_key(
    table_name: str, fact: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return one row counting the fact table's total rows, null keys and orphaned rows."""
    tagged_df = fact.select(key, F.lit(False).alias("known")).unionByName(
        dimension.select(key, F.lit(True).alias("known"))
    )
    key_counts = tagged_df.groupBy(key).agg(
        F.count_if(~F.col("known")).alias("count"), F.bool_or("known").alias("known")
    )
    return _summarise_key_audit(
        table_name, key, key_counts, F.when(~F.col("known"), F.col("count"))
    )


def _summarise_key_audit(
    table_name: str, key: str, key_counts: DataFrame, violations: Column
) -> DataFrame:
    is_null = F.col(key).isNull()
    return key_counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(is_null, F.col("count")))).alias("null_rows"),
        F.zeroifnull(F.sum(F.when(~is_null, violations))).alias("violations"),
    )
