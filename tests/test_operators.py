"""Test the generic operators against hand-computed or brute-force results."""

import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from bankmart.operators.audit import audit_foreign_key, audit_primary_key
from bankmart.operators.calendar import attach_date_keys, date_bounds, build_calendar
from bankmart.operators.cleaning import delete_where, map_codes, update_where
from bankmart.operators.graph import connected_components
from bankmart.operators.imputation import (
    fill_with_group_mode,
    fill_with_mode,
    fill_within_group,
    impute_key,
)
from bankmart.operators.joins import (
    find_keys_with_all_items,
    skew_aware_join,
    star_join,
)
from bankmart.operators.matching import find_one_edit_matches
from bankmart.operators.metrics import discrete_quantiles
from bankmart.operators.ranking import deduplicate, tie_break_order, top_k_by_frequency
from bankmart.operators.timelines import as_of_join, build_scd2_history, state_as_of
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows


def test_delete_and_update_skip_rows_with_null_condition(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (0, 5), (None, 7)])
    is_positive = F.col("a") > 0
    assert_same_rows(delete_where(df, is_positive), [(0, 5), (None, 7)])
    swapped_df = update_where(df, is_positive, {"a": F.col("b"), "b": F.col("a")})
    assert_same_rows(swapped_df, [(2, 1), (0, 5), (None, 7)])


def test_map_codes_overwrites_existing_labels(spark):
    df = make_df(
        spark, "label string, code string", [("old", "A"), ("old", "a"), ("old", None)]
    )
    relabelled_df = map_codes(df, "code", {"A": ("new",)}, ["label"])
    assert_same_rows(relabelled_df, [("A", "new"), ("a", None), (None, None)])


def test_deduplicate_groups_null_keys_and_breaks_ties(spark):
    rows = [("k", 2, None), ("k", 2, "b"), ("k", 2, "b"), ("k", 1, "a"), (None, 1, "x")]
    df = make_df(spark, "key string, n int, text string", [*rows, (None, 3, "y")])
    deduplicated_df = deduplicate(
        df, ["key"], [F.desc("n"), *tie_break_order(["text"])]
    )
    assert_same_rows(deduplicated_df, [("k", 2, "b"), (None, 3, "y")])


def test_top_k_by_frequency_breaks_ties_by_value(spark):
    df = make_df(
        spark, "value string", [(value,) for value in ["b", "a", "c", "c", *[None] * 3]]
    )
    assert_same_rows(top_k_by_frequency(df, "value", 2), [("c", 2, 1), ("a", 1, 2)])


def test_impute_key_uses_lowest_matching_key_and_never_matches_nulls(spark):
    keyed_rows = [("2", "ana"), ("1", "ana"), ("3", None)]
    df = make_df(
        spark, "id string, name string", [*keyed_rows, (None, "ana"), (None, None)]
    )
    assert_same_rows(
        impute_key(df, "id", ["name"]), [*keyed_rows, ("1", "ana"), (None, None)]
    )


def test_fill_within_group_skips_null_keys(spark):
    unchanged_rows = [(1, "b"), (1, "a"), (2, None), (None, "z"), (None, None)]
    df = make_df(spark, "id int, city string", [*unchanged_rows, (1, None)])
    assert_same_rows(fill_within_group(df, "id", ["city"]), [*unchanged_rows, (1, "a")])


def test_mode_imputation_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    unchanged_rows = [(1, "b"), (1, "a"), (2, "b")]
    df = make_df(
        spark, "id int, value string", [*unchanged_rows, *[(1, None)] * 3, (3, None)]
    )
    assert_same_rows(
        fill_with_mode(df, "value"), [*unchanged_rows, *[(1, "b")] * 3, (3, "b")]
    )
    for mode_bytes in (None, 300):
        filled_df = fill_with_group_mode(df, "value", "id", mode_bytes)
        assert_same_rows(filled_df, [*unchanged_rows, *[(1, "a")] * 3, (3, None)])


def test_star_join_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    fact_df = make_df(spark, "a int, b int", [(1, 1), (2, None)])
    dimensions = {
        "a": make_df(spark, "a int, x string", [(1, "p"), (1, "q")]),
        "b": make_df(spark, "b int, y string", [(1, "r"), (None, "s")]),
    }
    joined_rows = collect_rows(star_join(fact_df, dimensions), "a", "x", "y")
    assert_same_rows(joined_rows, [(1, "p", "r"), (1, "q", "r"), (2, None, None)])


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="int to bigint"):
        skew_aware_join(
            make_df(spark, "id int", []), make_df(spark, "id bigint", []), ["id"]
        )


def test_find_keys_with_all_items_requires_every_item(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "b"), (None, "a"), (None, "b")]
    df = make_df(spark, "who int, item string", rows)
    assert_same_rows(find_keys_with_all_items(df, "who", "item", ["a", "b"]), [(2,)])


def test_date_keys_are_null_outside_calendar_range(spark):
    births_df = make_df(spark, "born date", [(date(2024, 2, 27),), (None,)])
    calendar_df = build_calendar(date_bounds(births_df, "born", date(2024, 2, 29)))
    days = [
        date(2024, 2, 26),
        date(2024, 2, 27),
        date(2025, 2, 28),
        date(2025, 3, 1),
        None,
    ]
    keyed_df = attach_date_keys(
        make_df(spark, "day date", [*zip(days)]), calendar_df, {"day": "key"}
    )
    assert_same_rows(keyed_df, zip(days, [None, 20240227, 20250228, None, None]))
    assert calendar_df.count() == 368
    assert build_calendar(date_bounds(births_df, "born", date(2000, 1, 1))).isEmpty()


def test_quantiles_are_not_interpolated(spark):
    df = make_df(
        spark,
        "id int, n int",
        [(1, n) for n in range(1, 11)] + [(2, 7)] * 2 + [(2, 40)],
    )
    quantiles_df = discrete_quantiles(df, ["id"], "n", {"median": 50, "p90": 90})
    assert_same_rows(quantiles_df, [(1, 10, 5.5, 5, 9), (2, 3, 18.0, 7, 40)])


def test_key_audits_count_rows(spark):
    df = make_df(spark, "id string", [*zip(["a", "a", "a", "b", "b", None, None])])
    reference_df = make_df(spark, "id string", [*zip(["a", "a", "B", None])])
    assert_same_rows(audit_primary_key("t", df, "id"), [("t", "id", 7, 2, 3)])
    assert_same_rows(
        audit_foreign_key("t", df, reference_df, "id"), [("t", "id", 7, 2, 2)]
    )


def test_as_of_join_window_bounds_are_inclusive(spark):
    def make_date(day):
        return day and date(2025, 1, day)

    df = make_df(
        spark, "id int, day date", [(1, make_date(n)) for n in (1, 2, 5, 6, 9, None)]
    )
    events = [(1, make_date(2), "x"), (1, make_date(9), "y"), (2, make_date(5), "z")]
    joined_df = as_of_join(
        df, make_df(spark, "id int, at date, what string", events), "id", "day", "at", 3
    )
    expected = zip(
        map(make_date, (1, 2, 5, 6, 9, None)), [None, "x", "x", None, "y", None]
    )
    assert_same_rows(collect_rows(joined_df, "day", "what"), expected)


@pytest.fixture
def records(set_conf):
    """Return partial updates skewed towards one key and configure many shuffle partitions."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 24,
        }
    )
    rng = random.Random(5)
    values = ["x", "y", *[None] * 14]
    keys = (rng.choice([3, 3, 3, 4, rng.randrange(9)]) for _ in range(160))
    return [
        (key, rng.randrange(4), n, *rng.sample(values, 2)) for n, key in enumerate(keys)
    ]


def test_state_as_of_forward_fills_across_partitions(spark, records):
    lookups = [
        (key, timestamp, 0) for key in (*range(10), 3, 3) for timestamp in range(-1, 5)
    ]
    expected = []
    for lookup in lookups:
        state = (None, None)
        for key, timestamp, _, *values in sorted(records):
            if key == lookup[0] and timestamp <= lookup[1]:
                state = tuple(new or old for new, old in zip(values, state))
        expected.append((*lookup, *state))

    lookups_df = make_df(spark, "id int, at int, serial int", lookups)
    updates_df = make_df(
        spark, "id int, at int, serial int, a string, b string", records
    )
    assert_same_rows(
        state_as_of(lookups_df, updates_df, "id", "at", "serial", ["a", "b"]), expected
    )


def test_scd2_history_handles_keys_spanning_partitions(spark, records):
    expected = []
    for key, updates in itertools.groupby(
        sorted(records), key=lambda record: record[0]
    ):
        state, versions = (None, None), []
        for _, timestamp, _, *values in updates:
            state = tuple(new or old for new, old in zip(values, state))
            if not versions or versions[-1][:2] != state:
                versions.append((*state, timestamp))
        end_times = [version[-1] for version in versions[1:]] + [None]
        expected += [
            (key, n + 1, *version, end_times[n]) for n, version in enumerate(versions)
        ]

    updates_df = make_df(
        spark, "id int, at int, serial int, a string, b string", records
    )
    assert_same_rows(
        build_scd2_history(updates_df, "id", "at", "serial", ["a", "b"]), expected
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 500)
    chain_nodes = nodes[:150]
    hub_nodes = nodes[150:300]
    other_nodes = nodes[300:]
    edges = [
        *itertools.pairwise(chain_nodes),
        *((max(hub_nodes), node) for node in hub_nodes),
        *(tuple(rng.choices(other_nodes, k=2)) for _ in range(130)),
    ]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    edges_df = make_df(spark, "a int, b int", [*edges, *edges[:9], (None, 1)])
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def test_find_one_edit_matches_agrees_with_brute_force(spark):
    def generate_deletions(text):
        return {text[:n] + text[n + 1 :] for n in range(len(text))}

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return a in generate_deletions(b) or b in generate_deletions(a)

    long_text = "".join(random.Random(2).choices("abcdef", k=201))
    texts = {
        "".join(t) for size in range(5) for t in itertools.product("aé😀", repeat=size)
    }
    for n in (0, 1, 2, 3, 4, 100, 101, 200, 201):
        texts |= {
            long_text[:n] + edit + long_text[n + num_deleted :]
            for edit in ("", "x", "xy")
            for num_deleted in (0, 1)
        }
    rows = [(1, text) for text in sorted(texts)]
    expected = [(1, a, b) for a in texts for b in texts if is_one_edit_apart(a, b)]

    query_df = make_df(spark, "block int, text string", [*rows, (None, "a"), (1, None)])
    reference_df = make_df(
        spark, "block int, text string", [*rows, *rows[:5], (2, "a"), (None, "é")]
    )
    assert_same_rows(
        find_one_edit_matches(query_df, reference_df, "text", ["block"]), expected
    )
