"""Tests for source mixing against a pure-Python water-filling reference."""

import random
from collections import Counter, defaultdict

import pytest

from bankmart.llm.mixing import mix_sources, explode_copies
from bankmart.llm.queries import source_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, to_sorted_tuples, write_documents


def allocate_by_water_filling(sizes, weights, budget, max_epochs):
    targets, unallocated = {}, set(sizes)
    while unallocated:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source
            for source in unallocated
            if weights[source] * level > max_epochs * sizes[source]
        }
        for source in capped or unallocated:
            targets[source] = min(weights[source] * level, max_epochs * sizes[source])
        unallocated -= set(targets)
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {
        "B": 4,
        "a": 2500,
        "b": 500,
        "": 40,
        "z": 330,
        "é": 200,
        "\U0001f600": 1,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(1, 60), None, source) for n, source in enumerate(sources)
    ]
    rows += [(-n, text, None, "b") for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    rows += [
        (None, "no id", None, "a"),
        rows[7],
        rows[7],
        (9000, "long " * 20_000, None, "a"),
    ]
    return [*rows, (9001, None, None, "wordless")]


@pytest.fixture(scope="module")
def mix(spark, rows, tmp_path_factory):
    return source_mix(
        spark, write_documents(tmp_path_factory.mktemp("mix"), rows)
    ).collect()


def test_sizes_and_targets_match_water_filling_reference(rows, mix):
    doc_sizes = [
        (n, source, len((text or "").encode().split())) for n, text, _, source in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.source, row.size) for row in mix
    ) == to_sorted_tuples(doc_sizes)
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = allocate_by_water_filling(source_sizes, weights, source_sizes.total(), 3)
    assert (
        2
        < sum(targets[source] == 3 * source_sizes[source] for source in source_sizes)
        < len(source_sizes)
    )
    for row in mix:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])


def test_each_source_is_within_half_a_document_of_its_target(mix):
    rows_by_source = defaultdict(list)
    for row in mix:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_mix_is_independent_of_row_order_and_file_count(spark, rows, mix, tmp_path):
    actual_df = source_mix(spark, write_documents(tmp_path, rows[::-1], files=5))
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(mix)


def test_explicit_weights_respect_max_epochs_when_budget_is_unreachable(spark):
    docs = spark.sql(
        "SELECT id doc_id, if(id < 20, 'a', 'b') source, 10 size FROM range(40)"
    )
    mix_df = mix_sources(
        docs, {"a": 1, "absent": 2.5, None: 1}, budget=10_000, max_epochs=2.5
    )
    epoch_counts = Counter(
        (row.source, row.epoch) for row in explode_copies(mix_df).collect()
    )
    assert epoch_counts == {("a", 1): 20, ("a", 2): 20, ("a", 3): 10}


def test_empty_input(spark, tmp_path):
    assert source_mix(spark, write_documents(tmp_path, [])).collect() == []
