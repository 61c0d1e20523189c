"""Row-level cleaning. These are projections and filters, so Spark fuses them into one pass."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.numbers import is_number
from bankmart.functions.text import is_token, null_if_token


def standardize(
    rows: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each standardisation rule to its column."""
    return rows.withColumns({name: rule(F.col(name)) for name, rule in rules.items()})


def select_with_pushdown_barrier(
    rows: DataFrame, *columns: Column | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``select(*keep, *columns)`` while blocking predicate pushdown on expensive ``columns``.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse every value twice. It does not push filters on a generator's output below the generator.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*columns))))


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true, keeping those where it is false or null."""
    return rows.filter(~condition.eqNullSafe(True))


def update_where(
    rows: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update rows where the condition is true, evaluating all expressions on the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def drop_missing(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column.

    Unlike ``dropna``, this lets the optimiser infer that the keys are non-null. Downstream joins
    then add no null filters of their own, which would prevent shuffle reuse between consumers.
    """
    return rows.filter(reduce(and_, map(F.isnotnull, keys), F.lit(True)))


def drop_invalid_keys(rows: DataFrame, key: str, tokens: Iterable[str]) -> DataFrame:
    """Drop rows whose key is null, purely numeric or a sentinel token."""
    key_col = F.col(key)
    return delete_where(
        rows, key_col.isNull() | is_number(key_col) | is_token(key_col, tokens)
    )


def null_sentinels(
    rows: DataFrame, columns: Iterable[str], tokens: Sequence[str]
) -> DataFrame:
    """Replace sentinel tokens with null in the given string columns, ignoring case."""
    return rows.withColumns(
        {name: null_if_token(F.col(name), tokens) for name in columns}
    )


def drop_sentinel_rows(
    rows: DataFrame, sentinels: Mapping[str, Iterable[object]]
) -> DataFrame:
    """Drop rows where any of the given columns contains one of its sentinel values."""
    conditions = (F.col(name).isin(*values) for name, values in sentinels.items())
    return delete_where(rows, reduce(or_, conditions))


def map_codes(
    rows: DataFrame,
    code_col: str,
    labels: Mapping[str, Sequence[str]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Drop ``output_cols`` and re-append them from a code lookup. Unknown codes map to null."""
    label_exprs = {}
    for index, name in enumerate(output_cols):
        label_by_code = F.map_from_arrays(
            F.lit(list(labels)), F.lit([values[index] for values in labels.values()])
        ).cast("map<string,string>")
        label_exprs[name] = F.try_element_at(label_by_code, F.col(code_col))
    return rows.drop(*output_cols).withColumns(label_exprs)


def patch_rows(
    rows: DataFrame,
    key: str,
    patches: Mapping[str, Mapping[str, object]],
    only_nulls: bool = False,
) -> DataFrame:
    """Apply a small set of manual corrections, given as ``{key_value: {column: value}}``."""
    dtypes = dict(rows.dtypes)
    for key_value, patch in patches.items():
        updates = {
            name: F.lit(value).cast(dtypes[name]) for name, value in patch.items()
        }
        if only_nulls:
            updates = {name: F.coalesce(name, value) for name, value in updates.items()}
        rows = update_where(rows, F.col(key) == key_value, updates)
    return rows
