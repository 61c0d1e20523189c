"""Check that sketch estimates are within their error bounds of the exact results."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bankmart.crosscheck import load_sql
from bankmart.operators.sketches import (
    approx_distinct_cube,
    find_heavy_hitters,
    overlap_matrix,
    approx_quantiles,
)
from bankmart.reports import estimates
from tests.compare import collect_rows, fetch_sql_rows


def fetch_non_null_rows(data_dir, query_name, columns):
    rows = fetch_sql_rows(data_dir, f"SELECT {columns} FROM ({load_sql(query_name)})")
    return [row for row in rows if None not in row]


@pytest.fixture(params=["hostile_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_heavy_keys_include_all_frequent_and_no_rare_keys(spark, data_dir):
    rows = fetch_sql_rows(
        data_dir, "SELECT customer_id, campaign_id FROM campaign_interactions"
    )
    counts = Counter(
        key for row in rows for key in zip(["customer_id", "campaign_id"], row)
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_heavy_keys(spark, data_dir))
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * len(rows)
    }
    for key, estimate in actual.items():
        assert counts[key] >= 0.005 * len(rows)
        assert estimate == pytest.approx(counts[key], abs=0.0025 * len(rows))


@pytest.fixture
def two_levels(monkeypatch):
    """Lower the merge fan-in so that even small inputs need a two-level merge."""
    monkeypatch.setattr("bankmart.operators.sketches._TASKS_PER_MERGE", 2)


@pytest.mark.usefixtures("two_levels")
def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(0, 1_000_000, 1, 8).withColumn("group", F.lit("all"))
    actual = collect_rows(approx_quantiles(df, ["group"], F.col("id"), [1, 50, 99]))
    assert [row[1:3] for row in actual] == [(1_000_000, pct) for pct in (1, 50, 99)]
    assert [row[3] for row in actual] == pytest.approx(
        [10_000, 500_000, 990_000], abs=2000
    )


@pytest.mark.usefixtures("two_levels")
def test_overlap_and_distinct_counts_when_sets_exceed_sketch_capacity(spark):
    ranges = {
        "a": (0, 200_000),
        "b": (100_000, 300_000),
        "c": (0, 150_000),
        "d": (400_000, 400_009),
    }
    name_cols = [
        F.when(F.col("id").between(a, b - 1), name) for name, (a, b) in ranges.items()
    ]
    members = (
        spark.range(500_000)
        .withColumns(
            {
                "member": F.col("id").cast("string"),
                "name": F.explode(F.array(*name_cols)),
            }
        )
        .dropna()
    )
    sets = {name: set(range(*bounds)) for name, bounds in ranges.items()}

    overlaps = {
        row[:2]: row[2]
        for row in collect_rows(overlap_matrix(members, "name", "member"))
    }
    exact_jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(sets, 2)
    }
    assert overlaps == pytest.approx(exact_jaccard, abs=0.01)
    exact_counts = {name: len(ids) for name, ids in sets.items()} | {None: 300_009}
    estimated_counts = dict(
        collect_rows(approx_distinct_cube(members, ["name"], "member"))
    )
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.usefixtures("two_levels")
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n = F.col("id")
    value = F.when(n % 3 == 0, None).when(n % 60 == 1, "").when(n % 300 == 2, "light")
    df = spark.range(300_000).select(value.otherwise(n.cast("string")).alias("value"))
    actual = dict(
        collect_rows(
            find_heavy_hitters(df, ["value"], 0.0075), "raw_value", "estimated_rows"
        )
    )
    assert actual == pytest.approx({None: 100_000, "": 5000}, abs=750)
