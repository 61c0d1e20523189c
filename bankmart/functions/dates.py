"""Date column expressions, all independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "h:mm": "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]",
    "y": "(?!0000)[0-9]{4}",
    "m": "[0-9][0-9]?+",
    "d": "[0-9][0-9]?+",
}
_BRACKET_PATTERNS = {"[": "(?:", "]": ")?"}


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Trim and parse a string using the first matching format. Return null for invalid dates.

    Formats look like ``d/m/y[ h:mm]``, where brackets mark optional parts. The year has four
    digits and the minutes two; day, month and hour have one or two.
    """
    return _reformat_date_string(text, formats, "y-m-d").try_cast("date")


def parse_time(text: Column, formats: Sequence[str]) -> Column:
    """Parse like ``parse_date``, but keep the hour and minute. The time defaults to midnight."""
    return _reformat_date_string(text, formats, "y-m-d h:mm").try_cast("timestamp_ntz")


def _reformat_date_string(
    text: Column, formats: Sequence[str], target_format: str
) -> Column:
    """Convert a date string to ``target_format``, leaving the fields empty if no format matches.

    Calling ``try_to_date`` once per format costs a JVM exception for every failed parse. Instead,
    all formats are combined into one regex alternation, where unmatched capture groups stay empty.
    """
    field_regex = "|".join(_FIELD_PATTERNS)
    group_refs = dict.fromkeys(_FIELD_PATTERNS, "")
    group_counter = count(1)

    def token_to_regex(token: re.Match) -> str:
        if token[0] not in _FIELD_PATTERNS:
            return _BRACKET_PATTERNS.get(token[0], re.escape(token[0]))
        group_refs[token[0]] += f"${next(group_counter)}"
        return f"({_FIELD_PATTERNS[token[0]]})"

    alternatives = "|".join(
        re.sub(f"{field_regex}|.", token_to_regex, fmt) for fmt in formats
    )
    replacement = re.sub(field_regex, lambda match: group_refs[match[0]], target_format)
    return F.regexp_replace(text, rf"(?s)\A *+(?:{alternatives}|.*+) *+\z", replacement)


def date_key(day: Column) -> Column:
    """Convert a date to an integer yyyymmdd date key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_key_text(day: Column) -> Column:
    """Convert a date to a yyyymmdd string, zero-padded to eight digits."""
    return F.lpad(date_key(day).cast("string"), 8, "0")


def date_from_key(key: Column) -> Column:
    """Convert a numeric or string yyyymmdd date key to a date."""
    int_key = key.cast("int")
    year = (int_key / 10_000).cast("int")
    month = (int_key / 100).cast("int") % 100
    return F.make_date(year, month, int_key % 100)


def completed_years(start_date: Column, today: date) -> Column:
    """Count full years up to ``today``. A 29 February anniversary is not reached on the 28th."""
    is_before_anniversary = (
        F.month(start_date) * 100 + F.dayofmonth(start_date)
        > today.month * 100 + today.day
    )
    return today.year - F.year(start_date) - is_before_anniversary.cast("int")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def period_of(day: str, within_days: int) -> Column:
    """Return a date's bucket index. Dates up to ``within_days`` later are at most one bucket ahead."""
    return F.floor(F.unix_date(day) / (within_days + 1))
