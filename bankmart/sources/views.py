"""Expose warehouse tables as SQL views named ``<layer>.<table>``."""

import warnings

from pyspark.sql import SparkSession

from bankmart.sources.merge_table import MergeTable
from bankmart.sources.storage import list_child_names
from bankmart.sources.warehouse import Layer


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Register a view in the session catalog for each batch, merge and live table.

    Stale tables, whose inputs have changed since they were built, get no view. Call this again
    after a load or merge, because each view is pinned to its table's current folders.
    """
    for schema in list_child_names(spark, warehouse):
        layer = Layer(spark, warehouse, schema)
        for entry in list_child_names(spark, layer.folder):
            table = entry.removesuffix(".parquet")
            folder = f"{layer.folder}/{entry}"
            query = (
                _build_parquet_query(folder)
                if layer.has(table)
                else _build_incremental_table_query(spark, folder)
            )
            if not query:
                continue
            view = f"{_quote_identifier(schema)}.{_quote_identifier(table)}"
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
            if layer.is_stale(table):
                warnings.warn(
                    f"{schema}.{table} is stale; rebuild it to query it", stacklevel=2
                )
                spark.sql(f"DROP VIEW IF EXISTS {view}")
            else:
                spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def _build_incremental_table_query(spark: SparkSession, folder: str) -> str | None:
    """Build the query for a merge table or a streaming sink stored next to its checkpoint."""
    sink_path = f"{folder}/table"
    if merge_table := MergeTable.open(spark, folder) or MergeTable.open(
        spark, sink_path
    ):
        union_query = " UNION ALL ".join(
            map(_build_parquet_query, merge_table.live_folders())
        )
        return merge_table.rule.format(rows=f"({union_query})")
    has_data_files = any(
        name.endswith(".parquet") for name in list_child_names(spark, sink_path)
    )
    return _build_parquet_query(sink_path) if has_data_files else None


def _build_parquet_query(folder: str) -> str:
    return f"SELECT * FROM parquet.{_quote_identifier(folder)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
