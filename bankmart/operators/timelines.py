"""As-of joins and SCD Type 2 history over time-ordered events.

When the number of events per key is unbounded, a per-key window would send a hot key to a single
task. Instead, events are range-partitioned into evenly sized chunks and windows run within each
chunk. State is carried across chunk boundaries in a table with one row per chunk. That table is
bounded by the number of shuffle partitions, so it is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.sources.storage import materialize


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    day: str,
    event_day: str,
    within_days: int,
) -> DataFrame:
    """Join each row to its key's latest event in the last ``within_days`` days, same day included.

    ``events`` must have at most one row per key and day, so the date range bounds the events per
    key. Both sides are unioned into one timeline, so each row matches at most one event.
    """
    event_cols = [name for name in events.columns if name != key]
    timeline = df.withColumn("_day", F.col(day)).unionByName(
        events.select(
            key, F.col(event_day).alias("_day"), F.struct(*event_cols).alias("_event")
        ),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_event").isNull()
    events_first = Window.partitionBy(key).orderBy("_day", is_left_row)
    running_window = events_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_recent = F.datediff(day, f"_latest.{event_day}") <= within_days
    return (
        timeline.withColumn(
            "_latest", F.last("_event", ignorenulls=True).over(running_window)
        )
        .filter(is_left_row)
        .select(
            *df.columns,
            *(
                F.when(is_recent, F.col(f"_latest.{name}")).alias(name)
                for name in event_cols
            ),
        )
    )


def build_scd2_history(
    updates: DataFrame, key: str, time: str, tie_break: str, tracked: Sequence[str]
) -> DataFrame:
    """Build numbered SCD Type 2 versions with ``valid_from`` and ``valid_to`` from partial updates.

    A null in a tracked column means "unchanged". A key's first record starts a version, and so
    does each record that changes its state.
    """
    order = [time, tie_break]
    # The key is forward-filled like an attribute, so its previous value is null on its first row.
    starts_version = F.isnull(f"_old_{key}")
    for name in tracked:
        starts_version |= ~F.col(name).eqNullSafe(F.col(f"_old_{name}"))
    versions = (
        _with_previous_values(
            _assign_chunks(updates, key, order), key, order, [key, *tracked]
        )
        .withColumns({name: F.coalesce(name, f"_old_{name}") for name in tracked})
        .filter(starts_version)
    )
    return _number_versions(versions, key, order).select(
        key, "version_no", *tracked, F.col(time).alias("valid_from"), "valid_to"
    )


def state_as_of(
    df: DataFrame,
    updates: DataFrame,
    key: str,
    time: str,
    tie_break: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Add point-in-time values of the tracked columns to each row, derived from partial updates.

    Updates with the same timestamp as the row are included. Both sides need the key, time and
    tie-break columns, and a key may have any number of rows on either side.
    """
    order = [time, "_is_row", tie_break]
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        updates.select(key, time, tie_break, *tracked, F.lit(False).alias("_is_row")),
        allowMissingColumns=True,
    )
    return (
        _with_previous_values(_assign_chunks(timeline, key, order), key, order, tracked)
        .filter("_is_row")
        .select(*df.columns, *(F.col(f"_old_{name}").alias(name) for name in tracked))
    )


def _assign_chunks(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add a ``_chunk`` id ascending by key and order, materialized to keep boundaries stable."""
    partitioned = df.repartitionByRange(key, *order)
    return materialize(partitioned.withColumn("_chunk", F.spark_partition_id()))


def _with_previous_values(
    chunked: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each column's last non-null value from the key's preceding rows as ``_old_<column>``."""

    def last_in_chunk(name: str) -> Column:
        entry = F.struct(key, *order, F.col(name).alias("value"))
        return F.max(F.when(F.isnotnull(name), entry))

    prior_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carryover = chunked.groupBy("_chunk").agg(
        *(
            F.max(last_in_chunk(name)).over(prior_chunks).alias(f"_old_{name}")
            for name in columns
        )
    )
    prior_rows = (
        Window.partitionBy("_chunk", key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_values = {
        f"_old_{name}": F.coalesce(
            F.last(name, ignorenulls=True).over(prior_rows),
            _get_carryover_value(f"_old_{name}", key),
        )
        for name in columns
    }
    return chunked.join(F.broadcast(carryover), "_chunk").withColumns(previous_values)


def _number_versions(versions: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    time = F.col(order[0])
    window = Window.partitionBy("_chunk", key).orderBy(*order)
    chunk_versions = versions.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead(time).over(window),
        }
    )
    bounds = chunk_versions.groupBy("_chunk").agg(
        F.min(F.struct(key, time.alias("value"))).alias("head"),
        F.max(F.struct(key, "version_no")).alias("tail"),
    )
    running_total = F.sum("tail.version_no").over(
        Window.partitionBy(f"tail.{key}").orderBy("_chunk")
    )
    chunk_order = Window.orderBy("_chunk")
    carryover = bounds.withColumn(
        "tail", F.struct(f"tail.{key}", running_total.alias("value"))
    ).select(
        "_chunk",
        F.lag("tail").over(chunk_order).alias("_versions_before"),
        F.lead("head").over(chunk_order).alias("_next_start"),
    )
    offset = F.zeroifnull(_get_carryover_value("_versions_before", key))
    return chunk_versions.join(F.broadcast(carryover), "_chunk").withColumns(
        {
            "version_no": (F.col("version_no") + offset).cast("int"),
            "valid_to": F.coalesce(
                "valid_to", _get_carryover_value("_next_start", key)
            ),
        }
    )


def _get_carryover_value(struct_col: str, key: str) -> Column:
    """Return the value carried over from another chunk if its key matches the current row."""
    return F.when(F.col(struct_col)[key] == F.col(key), F.col(struct_col)["value"])
