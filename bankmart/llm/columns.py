"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.arrays import bounded_slices
from bankmart.operators.joins import unique_column_name

WORD = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Vectorized code needs tens of bytes per byte of text, and is fastest when that fits in CPU cache.
_DEFAULT_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def word_count(name: str) -> Column:
    """Count the words in a text column. Return 0 for null."""
    return F.regexp_count(text_or_empty(name), F.lit(WORD)).cast("long")


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = unique_column_name("fields", df)
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    The default 64 MB batch is buffered several times in both the JVM and Python, and neither
    releases that memory between tasks. Evaluation is lazy, so the setting must remain in place.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def make_batch_udf(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    slice_size: int = _DEFAULT_SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a vectorized function in an Arrow UDF.

    Each task calls ``make_batch_fn`` once and applies the returned function to slices of the input
    columns. A slice holds about ``slice_size`` bytes or list items of the first argument, so task
    memory is bounded by that size or by the largest row.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            arrays = batch.flatten()
            is_list = pa.types.is_nested(arrays[0].type)
            sizes = (pc.list_value_length if is_list else pc.binary_length)(arrays[0])
            for row_slice in bounded_slices(sizes.fill_null(0).to_numpy(), slice_size):
                yield batch_fn(*(array[row_slice] for array in arrays))

    configure_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and run it twice.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*(column.alias(f"argument_{i}") for i, column in enumerate(columns)))
    )


def build_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
