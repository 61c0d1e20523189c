"""Parquet I/O on any Spark-supported file system, and scratch space for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


def replacing_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that emits the ``_SUCCESS`` marker for ``is_complete``."""
    options = {_SUCCESS_MARKER_KEY: True, "partitionOverwriteMode": "static"}
    return rows.write.mode("overwrite").options(**options)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` and return a DataFrame that reads from it."""
    replacing_writer(rows).parquet(
        path, compression=get_parquet_codec(rows.sparkSession)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back to avoid recomputation.

    Unlike a cache, the copy survives executor loss, supports column pruning and gives the planner
    accurate size statistics.
    """
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


class Scratch:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame and immediately clean up its shuffle files."""
        folder = create_scratch_folder(self._spark)
        with session_setting(self._spark, _SHUFFLE_CLEANUP_KEY, True):
            table = write_table(rows, f"{folder}/rows")
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table returned by ``store`` until the application exits."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            fs, folder = _resolve(self._spark, self._folders.pop(table))
            fs.delete(folder, True)


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Override a Spark config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Use 32 MB input splits within a ``with`` block, unless a split size is already configured.

    Rows take over ten times their on-disk size in memory, so sorting a larger split would spill.
    """
    is_configured = spark.conf.get(_SPLIT_SIZE_KEY, None) is not None
    return (
        nullcontext()
        if is_configured
        else session_setting(spark, _SPLIT_SIZE_KEY, "32m")
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder shared by all executors. It is deleted when the application exits."""
    fs, folder = _resolve(
        spark, f"{_get_checkpoint_root(spark)}/bankmart-{uuid.uuid4().hex}"
    )
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return folder.toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def get_fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """Return a table's (path, size, modification time) for change detection, or None if missing."""
    fs, table_path = _resolve(spark, path)
    if not fs.exists(table_path):
        return None
    # Object stores have no modification time for folders, so prefer the _SUCCESS marker's.
    _, mtime_path = _resolve(
        spark, f"{path}/_SUCCESS" if is_complete(spark, path) else path
    )
    size = fs.getContentSummary(table_path).getLength()
    return (
        qualify_path(spark, path),
        size,
        fs.getFileStatus(mtime_path).getModificationTime(),
    )


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, folder = _resolve(spark, path)
    if not fs.exists(folder):
        return []
    return [status.getPath().getName() for status in fs.listStatus(folder)]


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(rows._jdf.inputFiles())


def stored_bytes(table: DataFrame) -> int:
    """Return the on-disk size from plan statistics. ``table`` must be a plain file scan."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, file_path = _resolve(spark, path)
    with closing(fs.create(file_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    fs, file_path = _resolve(spark, path)
    if not fs.exists(file_path):
        return None
    with closing(fs.open(file_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within the same file system."""
    fs, source_path = _resolve(spark, path)
    if not fs.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"cannot move {path} to {target}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bankmart-"))
    return sc.getCheckpointDir()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
