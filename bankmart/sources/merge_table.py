"""A merge-on-read Parquet table that supports batch upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankmart.sources.storage import (
    list_child_names,
    is_complete,
    read_text,
    write_table,
    write_text,
)

_MERGE_RULE_FILE = "_RULE.sql"


def build_keep_first_rule(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a merge rule that keeps the first row per key, sorted by the given SQL expressions."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked_query = f"SELECT *, row_number() OVER ({window}) AS _rank FROM {{rows}}"
    return f"SELECT * EXCEPT (_rank) FROM ({ranked_query}) WHERE _rank = 1"


def build_aggregate_rule(keys: Sequence[str], aggregations: Mapping[str, str]) -> str:
    """Build a merge rule that aggregates by key, given a mapping of column to SQL function."""
    agg_exprs = (
        f"{function}({name}) AS {name}" for name, function in aggregations.items()
    )
    return f"SELECT {', '.join([*keys, *agg_exprs])} FROM {{rows}} GROUP BY {', '.join(keys)}"


@dataclass(frozen=True)
class MergeTable:
    """A table stored as a snapshot plus subsequent batches, each in its own folder.

    Merge cost scales with the batch size, not the table size. A merge never modifies earlier
    folders, and a folder is only read once fully written, so an interrupted merge loses no data.

    Attributes:
        rule: SQL query that reduces ``{rows}`` to one row per key. It must produce the same result
            whether applied to all rows at once or to subsets first. It is stored with the table,
            so readers only need the path.
        compact_every: Number of batches between compactions into a new snapshot. Older folders
            are retained for active readers.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    rule: str
    compact_every: int = 20

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "MergeTable | None":
        """Open the table at ``path``, or return None if nothing has been merged there."""
        rule = read_text(spark, f"{path}/{_MERGE_RULE_FILE}")
        folders = cls(spark, path, "", rule).live_folders() if rule else []
        return (
            cls(spark, path, spark.read.parquet(folders[0]).schema, rule)
            if folders
            else None
        )

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of rows. Reusing the latest ``batch_id`` overwrites that batch."""
        batch_id = self._next_number() if batch_id is None else batch_id
        self._write(self._resolve(df), f"batch-{batch_id}")
        if (batch_id + 1) % self.compact_every == 0 and len(self.live_folders()) > 1:
            self._write(self.read(), f"snapshot-{batch_id}")

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents. ``df`` must have one row per key."""
        self._write(df, f"snapshot-{self._next_number()}")

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        folders = self.live_folders()
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return self._resolve(df) if len(folders) > 1 else df

    def superseded_folders(self) -> list[str]:
        """List folders superseded by the latest snapshot, safe to delete once readers finish."""
        snapshot_id = self._base()
        names = [f"batch-{n}" for n in self._numbers("batch") if n <= snapshot_id]
        names += [f"snapshot-{n}" for n in self._numbers("snapshot") if n < snapshot_id]
        return [f"{self.path}/{name}" for name in names]

    def live_folders(self) -> list[str]:
        """List the folders of the latest complete snapshot and all complete batches after it."""
        snapshot_id = self._base()
        names = [
            f"snapshot-{snapshot_id}",
            *(f"batch-{n}" for n in self._numbers("batch") if n > snapshot_id),
        ]
        return [f"{self.path}/{name}" for name in names if self._is_complete(name)]

    def _base(self) -> int:
        newest_first = reversed(self._numbers("snapshot"))
        return next((n for n in newest_first if self._is_complete(f"snapshot-{n}")), -1)

    def _next_number(self) -> int:
        return (
            max([*self._numbers("batch"), *self._numbers("snapshot")], default=-1) + 1
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(self.rule, rows=df)

    def _write(self, df: DataFrame, name: str) -> None:
        if read_text(self.spark, f"{self.path}/{_MERGE_RULE_FILE}") != self.rule:
            write_text(self.spark, f"{self.path}/{_MERGE_RULE_FILE}", self.rule)
        write_table(df, f"{self.path}/{name}")

    def _numbers(self, kind: str) -> list[int]:
        parts = (
            name.partition("-") for name in list_child_names(self.spark, self.path)
        )
        return sorted(int(number) for prefix, _, number in parts if prefix == kind)

    def _is_complete(self, name: str) -> bool:
        return is_complete(self.spark, f"{self.path}/{name}")
