"""Warehouse table storage, with one folder per layer."""

import json
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.sources.storage import (
    get_fingerprint,
    is_complete,
    read_text,
    create_scratch_folder,
    use_small_splits,
    write_table,
    write_text,
)

_MANIFEST = "_MANIFEST.json"


class Layer:
    """A set of Parquet tables at ``<warehouse>/<layer>/<table>.parquet``.

    The folder is created on the first write. Without a warehouse, the layer starts empty and uses
    a scratch folder.

    A table may have a manifest recording the fingerprints of its ``inputs`` and any other
    dependencies. The manifest is written after the table and deleted when the table is overwritten.
    """

    def __init__(self, spark: SparkSession, warehouse: str | None, name: str):
        self._spark = spark
        self._warehouse = warehouse
        self._name = name

    @property
    def folder(self) -> str:
        """The layer's root folder."""
        self._warehouse = self._warehouse or create_scratch_folder(self._spark)
        return f"{self._warehouse}/{self._name}"

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Check whether the table exists and was fully written."""
        return bool(self._warehouse) and is_complete(self._spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table from this layer."""
        return self._spark.read.parquet(self.path(table))

    def manifest(self, table: str) -> dict | None:
        """Return the table's manifest, or None if it has none."""
        return json.loads(
            read_text(self._spark, f"{self.path(table)}/{_MANIFEST}") or "null"
        )

    def is_stale(self, table: str) -> bool:
        """Check whether any input in the manifest has changed since the table was built."""
        fingerprints = (self.manifest(table) or {}).get("inputs", [])
        return any(
            get_fingerprint(self._spark, fp[0]) != tuple(fp)
            for fp in fingerprints
            if fp
        )

    def replace(
        self, table: str, df: DataFrame, manifest: dict | None = None
    ) -> DataFrame:
        """Create or overwrite the table and return a DataFrame that reads from it."""
        stored_df = write_table(df, self.path(table))
        if manifest:
            write_text(
                self._spark, f"{self.path(table)}/{_MANIFEST}", json.dumps(manifest)
            )
        return stored_df

    def replace_all(
        self,
        tables: Collection[str],
        build_df: Callable[[str], DataFrame],
        get_manifest: Callable[[str], dict | None] = lambda table: None,
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently, so small ones don't leave the cluster idle."""
        self._warehouse = self._warehouse or create_scratch_folder(self._spark)
        manifests = {table: get_manifest(table) for table in tables}

        def build(table: str) -> DataFrame:
            return self.replace(table, build_df(table), manifests[table])

        with use_small_splits(self._spark), ThreadPoolExecutor(
            max(len(tables), 1)
        ) as pool:
            futures = {
                table: pool.submit(inheritable_thread_target(self._spark)(build), table)
                for table in tables
            }
        return {table: future.result() for table, future in futures.items()}

    def create(self, table: str, schema: str) -> DataFrame:
        """Create an empty table with the given schema, overwriting any existing table."""
        return self.replace(table, self._spark.createDataFrame([], schema).limit(0))

    def append(
        self, table: str, df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Append rows, matching columns by position and casting to the table's schema.

        If ``columns`` is given, values are inserted into those columns and the rest are null.
        """
        schema = self.read(table).schema
        target_columns = list(schema.names if columns is None else columns)
        if len(target_columns) != len(df.columns) or not set(target_columns) <= set(
            schema.names
        ):
            raise ValueError(
                f"cannot put {df.columns} into columns {target_columns} of {table}"
            )
        projection = (
            (F.col(field.name) if field.name in target_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
        df.toDF(*target_columns).select(*projection).write.mode("append").parquet(
            self.path(table)
        )
