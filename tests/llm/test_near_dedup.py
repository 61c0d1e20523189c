"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankmart.llm.minhash import Banding, ShingleSets
from bankmart.llm.near_dedup import (
    SimilarityConfig,
    assign_leader_tiles,
    find_near_duplicates,
)
from bankmart.llm.queries import near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    load_sample_documents,
    write_documents,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size):
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    clusters = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        smaller, larger = sorted([shingle_sets[i], shingle_sets[j]], key=len)
        if smaller and 5 * len(smaller) >= 4 * len(larger):
            overlap = len(smaller & larger)
            if 5 * overlap >= 4 * (len(smaller) + len(larger) - overlap):
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
    min_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return to_sorted_tuples(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, sample_dir, tmp_path):
    words = [f"w{n}" for n in range(400)]
    long_text = generate_text(2, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        "É b",
        "é b",
        long_text,
        long_text[2000:],
    ]
    sliding_windows = [" ".join(words[n : n + 100]) for n in range(0, 200, 8)]
    prefix_sizes = zip("xxyy", (103, 83, 103, 82))
    threshold_texts = [
        " ".join(prefix + word for word in words[:size])
        for prefix, size in prefix_sizes
    ]
    rows = [row[:2] for row in load_sample_documents(sample_dir)]
    rows += [
        (5000 - n, text)
        for n, text in enumerate(texts + sliding_windows + threshold_texts)
    ]
    rows += [
        rows[3],
        (rows[3][0], sliding_windows[0]),
        (None, rows[4][1]),
        (None, "has no id"),
        (None, None),
    ]
    actual_df = near_duplicates(spark, write_documents(tmp_path, rows))
    assert to_sorted_tuples(actual_df.collect()) == brute_force_clusters(rows, 4)


def test_clusters_match_brute_force_with_oversized_buckets(spark, tmp_path):
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 150)
    texts = [apply_random_edits(base_text, 1 + n % 6, n) for n in range(150)] + [
        base_text
    ] * 100
    boilerplate_texts = [
        f"{boilerplate} {generate_text(10 + n, 15 + n // 2)}" for n in range(120)
    ]
    texts += boilerplate_texts + [
        apply_random_edits(text, 2, n) for n, text in enumerate(boilerplate_texts[::3])
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    actual_df = find_near_duplicates(
        documents(spark, tmp_path, rows), SimilarityConfig(block_size=6)
    )
    assert to_sorted_tuples(actual_df.collect()) == brute_force_clusters(rows, 5)


def test_leader_replication_for_large_bucket_is_spread_across_tasks(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    members_df = spark.range(20_000).selectExpr(
        "0L leader", "id node", "id label", "400L blocks"
    )
    tiles_pdf = (
        assign_leader_tiles(members_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    leader_rows = tiles_pdf[tiles_pdf.node == 0]
    member_rows = tiles_pdf[tiles_pdf.node != 0]
    assert sorted(member_rows.node) == list(range(1, 20_000))
    assert (
        sorted(leader_rows.tile) == sorted(set(member_rows.tile))
        and leader_rows.task.value_counts().max() < 100
    )


def test_band_collision_rate_matches_theory():
    word_lists = [[f"w{pair}x{n}" for n in range(100)] for pair in range(1500)]
    texts = pa.array(
        [
            " ".join(window)
            for words in word_lists
            for window in (words[:90], words[10:])
        ]
    )
    band_keys = np.array(
        ShingleSets.of(texts, 1).collection_keys(Banding()).to_pylist()
    )
    collisions = (band_keys[::2] == band_keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(20 * 0.8**3, rel=0.02)
    assert collisions.var() == pytest.approx(20 * 0.8**3 * (1 - 0.8**3), rel=0.15)
    assert collisions.min() >= 2 and Banding().miss_probability(0.8) < 2e-5


def test_empty_input(spark, tmp_path):
    assert near_duplicates(spark, write_documents(tmp_path, [])).collect() == []
