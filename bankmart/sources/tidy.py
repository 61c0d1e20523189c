"""Parsing and normalization of raw feed columns.

Raw values are trimmed and converted to an upper-case ID, a name, a lower-case label, a date or an
amount with cent precision. Empty strings, junk tokens and unparseable values become null.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.dates import parse_date, parse_time
from bankmart.functions.numbers import parse_amount
from bankmart.functions.text import (
    is_token,
    null_unless_matches,
    trim_lower,
    trim_upper,
)
from bankmart.operators.cleaning import drop_missing, select_with_pushdown_barrier
from bankmart.settings import HIGH_SENTINEL, LOW_SENTINEL, Settings

# Date formats used by the feeds, most common first.
FEED_DATE_FORMATS = ("d/m/y[ h:mm]", "y-m-d", "y/m/d", "d-m-y")


def normalize_feed(
    raw_df: DataFrame,
    settings: Settings,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select and normalize the given columns, dropping rows with a null ``required`` column."""
    df = select_with_pushdown_barrier(
        raw_df, *(tidy_column(name, settings) for name in (*required, *optional))
    )
    return drop_missing(df, required)


def normalize_clicks(
    raw_contacts: DataFrame, settings: Settings, required: Sequence[str]
) -> DataFrame:
    """Apply ``normalize_feed`` to clicked contacts, filtering out the rest before parsing."""
    clicks = raw_contacts.filter(tidy_value("click_status", settings) == "yes")
    return normalize_feed(clicks, settings, required)


@lru_cache(maxsize=256)
def tidy_column(name: str, settings: Settings) -> Column:
    """Return the ``tidy_value`` expression aliased to ``name``."""
    return tidy_value(name, settings).alias(name)


@lru_cache(maxsize=256)
def tidy_value(name: str, settings: Settings) -> Column:
    """Build the normalization expression for a raw column or an entry in ``_DERIVED_COLUMNS``."""
    source_column, normalizer = _DERIVED_COLUMNS.get(name) or (name, _NORMALIZERS[name])
    return normalizer(F.col(source_column), settings)


def tidy_date(cell: Column) -> Column:
    """Parse a date using the feed formats, treating ambiguous dates as day-first."""
    return parse_date(cell, FEED_DATE_FORMATS)


def tidy_amount(cell: Column) -> Column:
    """Parse an amount to cent precision, replacing sentinel values with null."""
    return F.nullif(
        F.nullif(parse_amount(cell), F.lit(LOW_SENTINEL)), F.lit(HIGH_SENTINEL)
    )


def is_blank(cell: Column, settings: Settings) -> Column:
    """Check whether the trimmed value is empty or a configured junk token."""
    return is_token(F.trim(cell), ("", *settings.junk))


def is_sentinel_amount(amount: Column) -> Column:
    """Check whether a parsed amount is a sentinel for an unknown value."""
    return amount.isin(LOW_SENTINEL, HIGH_SENTINEL)


def is_click() -> Column:
    """Check whether a normalized contact was clicked, treating a null status as false."""
    return F.col("click_status").eqNullSafe("yes")


def _normalize_code(cell: Column, settings: Settings) -> Column:
    return F.when(~is_blank(cell, settings), trim_upper(cell))


def _normalize_customer_id(cell: Column, settings: Settings) -> Column:
    return null_unless_matches(trim_upper(cell), settings.customer_id_pattern)


def _name(cell: Column, settings: Settings) -> Column:
    return F.when(~is_blank(cell, settings), F.trim(cell))


def _normalize_label(cell: Column, settings: Settings) -> Column:
    return F.when(~is_blank(cell, settings), trim_lower(cell))


def _normalize_gender(cell: Column, settings: Settings) -> Column:
    return F.when(
        ~is_blank(cell, settings) | (trim_lower(cell) == "other"), trim_lower(cell)
    )


def _day(cell: Column, _: Settings) -> Column:
    return tidy_date(cell)


def _normalize_time(cell: Column, _: Settings) -> Column:
    return parse_time(cell, FEED_DATE_FORMATS)


def _normalize_amount(cell: Column, _: Settings) -> Column:
    return tidy_amount(cell)


def _passthrough(cell: Column, _: Settings) -> Column:
    return cell


_NORMALIZERS = {
    "customer_id": _normalize_customer_id,
    "gender": _normalize_gender,
    **dict.fromkeys(["product_id", "campaign_id"], _normalize_code),
    **dict.fromkeys(["customer_name", "campaign_name"], _name),
    **dict.fromkeys(
        ["product_type", "product_name", "channel", "status"], _normalize_label
    ),
    **dict.fromkeys(["preferred_channel", "city", "marital_status"], _normalize_label),
    **dict.fromkeys(["promotion_type", "click_status"], _normalize_label),
    **dict.fromkeys(["acquisition_date", "dob", "join_date"], _day),
    **dict.fromkeys(["launch_date", "sent_date", "click_date", "planned_date"], _day),
    **dict.fromkeys(
        ["total_account_balance", "total_liabilities", "income", "budget"],
        _normalize_amount,
    ),
    **dict.fromkeys(["update_id", "delivered_at"], _passthrough),
}

# Maps each derived column name to its (source column, normalizer).
_DERIVED_COLUMNS = {
    "date_of_birth": ("dob", _day),
    "match_name": ("customer_name", _normalize_code),
    "acquisition_time": ("acquisition_date", _normalize_time),
    "launch_time": ("launch_date", _normalize_time),
    "sent_time": ("sent_date", _normalize_time),
    "click_time": ("click_date", _normalize_time),
}
