"""Test the text parsers against Python reference implementations on generated inputs."""

import csv
import itertools
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from bankmart.functions.dates import parse_time
from bankmart.functions.numbers import parse_amount
from bankmart.functions.text import title_case
from bankmart.plans.clean import curate_contacts, curate_holdings
from bankmart.plans.silver import (
    AUTO_DATE_FORMATS,
    EXPLICIT_DATE_FORMATS,
    refine_contacts,
    refine_holdings,
)
from bankmart.sources.csv_lines import CsvFormat, parse_lines
from bankmart.sources.feeds import CONTACTS, HOLDINGS
from bankmart.sources.tidy import FEED_DATE_FORMATS
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows


def assert_parser_matches_reference(spark, texts, parser, reference):
    df = make_df(spark, "text string", [*zip(texts)])
    assert_same_rows(
        df.select("text", parser(F.col("text"))), zip(texts, map(reference, texts))
    )


def generate_typos(texts, alphabet, count=3000):
    rng, variants = random.Random(1), set(texts)
    for text in rng.choices(texts, k=count):
        pos = rng.randrange(len(text) + 1)
        variants.add(
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
        )
    return sorted(variants)


@pytest.mark.parametrize(
    "formats", [FEED_DATE_FORMATS, EXPLICIT_DATE_FORMATS, AUTO_DATE_FORMATS]
)
def test_parse_time_matches_strptime(spark, formats):
    directives = str.maketrans({"y": "%Y", "m": "%m", "d": "%d", "T": "%H:%M"})
    patterns = [
        date_format.replace("[ h:mm]", time_suffix)
        .replace("h:mm", "T")
        .translate(directives)
        for date_format in formats
        for time_suffix in ("", " h:mm")
    ]

    def reference_parse_time(text):
        text = text.strip(" ")
        # strptime is more lenient than the feed formats about spaces and one-digit minutes.
        if text.count(" ") != text.count(":") or ":" in text[-2:]:
            return None
        for pattern in patterns:
            try:
                return datetime.strptime(text, pattern)
            except ValueError:
                continue
        return None

    seed_dates = [
        "29/2/2024",
        "1/12/1999 23:59",
        "2000-02-29",
        "1900/2/28",
        "31-01-0001",
        "3/4/2025",
    ]
    texts = generate_typos(seed_dates, "0123459/-: ")
    assert_parser_matches_reference(
        spark, texts, lambda text: parse_time(text, formats), reference_parse_time
    )


@pytest.mark.parametrize("scale", [0, 2])
def test_parse_amount_matches_decimal_half_up_rounding(spark, scale):
    def reference_parse_amount(text):
        number = text.strip(" ").replace(",", "")
        unsigned = number[1:] if number.startswith(("+", "-")) else number
        if not unsigned.replace(".", "", 1).isdigit():
            return None
        amount = Decimal(number).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return amount if abs(amount) < 10**10 else None

    texts = generate_typos(
        ["9,999,999,999.49", "-0.495", "12,345.675", "+.5", "7."], "0459,.-+ e"
    )
    assert_parser_matches_reference(
        spark, texts, lambda text: parse_amount(text, scale), reference_parse_amount
    )


def test_title_case_capitalises_only_at_start_and_after_delimiters(spark):
    def reference_title_case(text):
        pairs = itertools.pairwise(" " + text.lower())
        return "".join(
            char.upper() if previous in " ,-" else char for previous, char in pairs
        )

    texts = ["".join(chars) for chars in itertools.product("aÉßǆ ,-'\n", repeat=3)]
    assert_parser_matches_reference(spark, texts, title_case, reference_title_case)


def test_parse_lines_matches_strict_csv_reader_on_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a," ', repeat=n)
    ]
    expected = []
    for line in lines:
        try:
            [fields] = csv.reader([line], strict=True)
        except csv.Error:
            continue
        expected.append((line, *(field or None for field in [*fields, *[""] * 6][:6])))

    df = make_df(spark, "line_text string", [*zip(lines)])
    assert_same_rows(
        parse_lines(df, CONTACTS.schema, CsvFormat(), ["line_text"]), expected
    )


@pytest.mark.parametrize(
    ("feed", "clean"),
    [
        (HOLDINGS, refine_holdings),
        (HOLDINGS, curate_holdings),
        (CONTACTS, refine_contacts),
        (CONTACTS, curate_contacts),
    ],
)
def test_cleaning_is_invariant_to_row_order_and_exact_duplicates(
    spark, hostile_dir, feed, clean
):
    raw_df = feed.read(spark, hostile_dir)
    assert_same_rows(
        clean(raw_df.union(raw_df).repartition(5)), collect_rows(clean(raw_df))
    )
