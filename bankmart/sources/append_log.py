"""Exactly-once appends to a plain Parquet table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bankmart.sources.storage import list_child_names, is_complete, move, write_table


@dataclass(frozen=True)
class AppendLog:
    """A commit log that tracks what has been appended to a table, such as files or records.

    A batch's rows are first staged in the log directory, hidden from readers of the table.
    Writing the log entries commits the batch, and its data files are then moved into the table.
    An interrupted batch is therefore either rewritten or completed by ``recover``. The log is
    stored inside the table directory, so replacing the table resets it.

    Attributes:
        table: Path to the table directory.
        schema: Schema of the log entries.
    """

    spark: SparkSession
    table: str
    name: str
    schema: str

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._committed())

    def entries(self) -> DataFrame:
        """Read the log entries of all committed batches."""
        paths = [f"{batch_dir}/entries" for batch_dir in self._committed()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, entries: DataFrame, rows: DataFrame | None = None) -> None:
        """Commit the entries and append their rows. Omit ``rows`` if already in the table."""
        self.recover()
        batch_dir = f"{self._folder}/batch-{len(self._committed())}"
        write_table(self._no_rows() if rows is None else rows, f"{batch_dir}/rows")
        write_table(entries, f"{batch_dir}/entries")
        self.recover()

    def recover(self) -> None:
        """Move any remaining staged files from the last committed batch into the table."""
        for batch_dir in self._committed()[-1:]:
            for name in list_child_names(self.spark, f"{batch_dir}/rows"):
                if name.startswith("part-"):
                    move(self.spark, f"{batch_dir}/rows/{name}", f"{self.table}/{name}")

    @property
    def _folder(self) -> str:
        return f"{self.table}/_{self.name}"

    def _committed(self) -> list[str]:
        num_batches = len(list_child_names(self.spark, self._folder))
        batch_dirs = [
            f"{self._folder}/batch-{batch_id}" for batch_id in range(num_batches)
        ]
        has_uncommitted = batch_dirs and not is_complete(
            self.spark, f"{batch_dirs[-1]}/entries"
        )
        return batch_dirs[:-1] if has_uncommitted else batch_dirs

    def _no_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.table).limit(0)
