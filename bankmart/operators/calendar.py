"""Build date dimensions and the date keys that reference them."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.dates import date_key, date_key_text


def date_bounds(rows: DataFrame, column: str, today: date) -> DataFrame:
    """Return one row with ``first_day`` (the earliest date) and ``last_day`` (today plus a year)."""
    return rows.agg(
        F.min(column).alias("first_day"),
        F.add_months(F.lit(today), 12).alias("last_day"),
    )


def date_spine(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day in an inclusive range, or no rows for null or reversed bounds."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def build_calendar(bounds: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day within ``date_bounds``. Sunday is weekday 0."""
    dates_df = bounds.select(
        date_spine(F.col("first_day"), F.col("last_day")).alias("full_date")
    )
    full_date = F.col("full_date")
    return dates_df.select(
        date_key_text(full_date).alias("date_key"),
        full_date,
        (F.dayofweek(full_date) - 1).alias("day_of_week"),
        F.weekofyear(full_date).alias("week_of_year"),
        F.month(full_date).alias("date_month"),
        F.year(full_date).alias("date_year"),
        (F.weekday(full_date) >= 5).alias("is_weekend"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.date_format(full_date, "EEEE").alias("day_name"),
    )


def null_outside_calendar(
    rows: DataFrame, calendar: DataFrame, days: Iterable[str]
) -> DataFrame:
    """Replace dates outside the calendar's range with null in the given columns.

    The calendar is contiguous, so a range check replaces a join.
    """
    bounds = F.struct(
        F.min("full_date").alias("first"), F.max("full_date").alias("last")
    )
    start_date = F.col("_span.first")
    end_date = F.col("_span.last")
    return (
        rows.withColumn("_span", calendar.agg(bounds).scalar())
        .withColumns(
            {
                name: F.when(F.col(name).between(start_date, end_date), F.col(name))
                for name in days
            }
        )
        .drop("_span")
    )


def attach_date_keys(
    rows: DataFrame, calendar: DataFrame, key_by_date_col: Mapping[str, str]
) -> DataFrame:
    """Add the mapped key column for each date column. Dates outside the calendar get a null key."""
    return (
        rows.withColumns(
            {key: F.col(date_col) for date_col, key in key_by_date_col.items()}
        )
        .transform(null_outside_calendar, calendar, key_by_date_col.values())
        .withColumns({key: date_key(F.col(key)) for key in key_by_date_col.values()})
    )
