"""String column expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_lower(text: Column) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def trim_upper(text: Column) -> Column:
    """Trim leading and trailing spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches ``pattern``, otherwise null."""
    return F.when(matches(text, pattern), text)


def is_token(text: Column, tokens: Iterable[str]) -> Column:
    """Check whether the string is in ``tokens``, ignoring case. Tokens must be lowercase."""
    return F.lower(text).isin(*tokens)


def null_if_token(text: Column, tokens: Iterable[str]) -> Column:
    """Replace values found in ``tokens`` with null, ignoring case. Tokens must be lowercase."""
    return F.when(~is_token(text, tokens), text)


def title_case(text: Column, breaks: str = " ,-") -> Column:
    """Convert to title case, treating each character in ``breaks`` as a word delimiter.

    Spark's ``initcap`` only splits on spaces, so it misses later items in lists like ``push,sms``.
    """
    lowered = F.lower(text)
    delimiters = re.escape(breaks)
    tokens = F.regexp_extract_all(
        lowered, F.lit(f"[^{delimiters}]+|[{delimiters}]+"), 0
    )
    return F.when(
        lowered.rlike(f"[{delimiters}]"),
        F.array_join(F.transform(tokens, _capitalise), ""),
    ).otherwise(_capitalise(lowered))


def _capitalise(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2)))
