"""Tests for parsing dates, amounts and names. The malformed values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from bankmart.functions.dates import (
    calendar_months_between,
    completed_years,
    date_from_key,
    date_key,
    date_key_text,
    parse_time,
)
from bankmart.functions.numbers import percentage, rounded_quotient
from bankmart.functions.text import title_case
from bankmart.plans.silver import auto_date, listed_date, whole_amount
from bankmart.settings import DEFAULTS
from bankmart.sources.tidy import FEED_DATE_FORMATS, tidy_amount, tidy_date, tidy_value
from tests.builders import make_df


def apply_functions(spark, inputs, *functions, kind="string", column="x"):
    """Apply column functions and map each input to its result (a tuple for multiple functions)."""
    df = make_df(spark, f"{column} {kind}", [(value,) for value in inputs])
    results = df.select(
        column, *(function(F.col(column)) for function in functions)
    ).collect()
    return {
        row[0]: row[1] if len(functions) == 1 else tuple(row[1:]) for row in results
    }


def test_date_parsers_handle_supported_formats(spark):
    april, july = date(2031, 4, 7), date(2031, 7, 4)
    expected = {
        "7/4/2031": (april, july, april),
        " 07/04/2031  ": (april, july, april),
        "7/4/2031 9:05": (july, None, april),
        "27/4/2031 23:59": (None, None, date(2031, 4, 27)),
        "2031-4-7": (april, april, april),
        "2031/04/07": (april, None, april),
        "7-4-2031": (april, None, april),
        "29/2/2024": (date(2024, 2, 29), None, date(2024, 2, 29)),
        "1/1/0001": (date(1, 1, 1),) * 3,
    }
    assert (
        apply_functions(spark, expected, listed_date, auto_date, tidy_date) == expected
    )


def test_invalid_dates_parse_to_null(spark):
    texts = [
        *[
            "31/2/2031",
            "29/2/2100",
            "0/1/2031",
            "1/1/0000",
            "7/4/31",
            "007/4/2031",
            "7/4-2031",
        ],
        *[
            "7/4/2031 24:00",
            "7/4/2031 9:5",
            "7/4/2031  9:05",
            "2031-04-07 9:05",
            "2031-04",
        ],
        *[
            "7/4/2031\n",
            "\t7/4/2031",
            "x\n2031-04-07",
            "٧/٤/٢٠٣١",
            "-9999",
            "2031",
            "",
            None,
        ],
    ]
    assert set(
        apply_functions(spark, texts, listed_date, auto_date, tidy_date).values()
    ) == {(None,) * 3}


def test_parse_time_ignores_session_time_zone(spark, set_conf):
    set_conf({"spark.sql.session.timeZone": "Europe/Berlin"})
    expected = {
        "30/3/2025 2:30": datetime(2025, 3, 30, 2, 30),
        "2025-03-30": datetime(2025, 3, 30),
        "30/3/2025 2:60": None,
    }
    assert (
        apply_functions(
            spark, expected, lambda text: parse_time(text, FEED_DATE_FORMATS)
        )
        == expected
    )


def test_amounts_are_rounded_once_half_away_from_zero(spark):
    cases = {
        "1,012.50": ("1013", "1012.50"),
        "7.495": ("7", "7.50"),
        " -2.5 ": ("-3", "-2.50"),
        "+.005": ("0", "0.01"),
        "5.": ("5", "5"),
        "0." + "4" * 60: ("0", "0.44"),
        "0" * 60 + "7": ("7", "7"),
        "-9,999.00": ("-9999", None),
        "999999999": ("999999999", None),
        "9999999999.99": (None, "9999999999.99"),
        **dict.fromkeys(
            ["NaN", "$5", "1e3", ".", "", "5\t", "1.2.3", "9" * 50], (None, None)
        ),
    }
    expected = {
        text: tuple(n and Decimal(n) for n in pair) for text, pair in cases.items()
    }
    assert apply_functions(spark, cases, whole_amount, tidy_amount) == expected


def test_quotients_are_rounded_exactly(spark):
    def mean(total, count):
        return rounded_quotient(F.lit(Decimal(total)), F.lit(count), 2)

    results = spark.range(1).select(
        percentage(F.lit(23), F.lit(80)),
        percentage(F.lit(7), F.lit(7)),
        mean("-0.05", 2),
        mean("49999999.99", 10**10),
        mean("1", 0),
    )
    assert list(results.first()) == [
        *map(Decimal, ["28.8", "100.0", "-0.03", "0.00"]),
        None,
    ]


def test_title_case_splits_on_spaces_commas_and_hyphens(spark):
    expected = {
        "push,SMS": "Push,Sms",
        "ash-on-sea": "Ash-On-Sea",
        "o'hara,  élise ": "O'hara,  Élise ",
        "a\tb": "A\tb",
        "ΖΩΗ": "Ζωη",
        "": "",
        None: None,
    }
    assert apply_functions(spark, expected, title_case) == expected


def test_age_counts_completed_years(spark):
    expected = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 3, 1): -1,
        None: None,
    }
    today = date(2025, 2, 28)
    assert (
        apply_functions(
            spark, expected, lambda day: completed_years(day, today), kind="date"
        )
        == expected
    )


def test_months_between_counts_boundaries(spark):
    expected = {date(2024, 12, 31): 0, date(2025, 1, 1): 1, date(2026, 1, 30): 13}
    start = F.lit(date(2024, 12, 31))
    months = apply_functions(
        spark, expected, lambda day: calendar_months_between(start, day), kind="date"
    )
    assert months == expected


def test_date_keys_round_trip(spark):
    days = [date.min, date.max, *(date(2024, 1, 1) + timedelta(n) for n in range(366))]
    keys = apply_functions(
        spark,
        days,
        date_key,
        date_key_text,
        lambda d: date_from_key(date_key_text(d)),
        kind="date",
    )
    for day in days:
        digits = day.isoformat().replace("-", "")
        assert keys[day] == (int(digits), digits, day)


def test_text_is_normalized_by_column_type(spark):
    expected = {
        "customer_id": {" c000000001 ": "C000000001", "C000000001\n": None, "C1": None},
        "product_id": {" p004": "P004", "Unknown": None},
        "customer_name": {" Ana LI ": "Ana LI", "???": None, "  ": None},
        "city": {" Port ELM": "port elm", "Other": None},
        "gender": {" Other": "other", "NaN": None},
    }
    for column, values in expected.items():
        expr = tidy_value(column, DEFAULTS)
        assert (
            apply_functions(spark, values, lambda _, expr=expr: expr, column=column)
            == values
        )
