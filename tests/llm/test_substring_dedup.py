"""Compare loser-tree merges with sorting, and substring deduplication with brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from bankmart.llm import string_merge
from bankmart.llm.arrays import Texts, lengths_to_offsets
from bankmart.llm.queries import substring_dedup
from bankmart.llm.substring_dedup import (
    MergeNetwork,
    find_hot_anchors,
    plan_passes,
    remove_repeated_passages,
)
from bankmart.llm.suffix_runs import Suffixes, SuffixScheme
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    load_sample_documents,
    write_documents,
)


def brute_force_dedup(rows, min_bytes):
    """Yield (doc_id, original bytes, removed spans, remaining bytes) for each row."""
    ranked_docs = [
        (float("inf") if n is None else n, n, (text or "").encode()) for n, text in rows
    ]
    min_rank_by_window = {}
    for rank, doc_id, data in sorted(ranked_docs, key=lambda doc: doc[0]):
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                min_rank_by_window.setdefault(data[start : start + min_bytes], rank)
                < rank
            ):
                mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, data, spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


def generate_overlapping_rows(seed, count):
    """Generate rows from random substrings of a few sources, so duplicates overlap and diverge."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 200),
        "".join(rng.choices("ab\0", k=600)),
        "ab" * 200,
        "a" * 300,
    ]

    def sample_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(110)]

    texts = ["".join(sample_substring() for _ in range(n % 7)) for n in range(count)]
    return [(rng.randrange(-50, 500), text) for text in texts]


def generate_sorted_runs(rng, run_count):
    runs = [
        sorted(rng.integers(3, size=(rng.integers(80), 6)).tolist())
        for _ in range(run_count)
    ]
    matrices = [np.array(run, np.uint8).reshape(-1, 6) * 127 for run in runs]
    lcps = np.concatenate(
        [string_merge.compute_lcp_array(matrix) for matrix in matrices]
    )
    return (
        np.concatenate(matrices),
        lcps,
        lengths_to_offsets(np.array([len(run) for run in runs])),
    )


@pytest.mark.parametrize("run_count", [1, 2, 3, 8, 37])
def test_merge_runs_matches_sorting(run_count):
    strings, lcps, offsets = generate_sorted_runs(
        np.random.default_rng(run_count), run_count
    )
    order, merged_lcps = string_merge.merge_runs(strings, lcps, offsets)
    assert sorted(order) == list(range(len(strings)))
    assert strings[order].tolist() == sorted(strings.tolist())
    assert (
        merged_lcps.tolist() == string_merge.compute_lcp_array(strings[order]).tolist()
    )


def test_loser_tree_skips_known_common_prefixes(monkeypatch):
    monkeypatch.setattr(string_merge, "_MAX_LANES", 1)
    rng = np.random.default_rng(1)
    strings, lcps, offsets = generate_sorted_runs(rng, 11)
    noise = rng.integers(256, size=strings.shape, dtype=np.uint8)
    front_coded = np.where(string_merge.front_coding_mask(lcps, 6), strings, noise)
    order, _ = string_merge.merge_runs(front_coded, lcps, offsets)
    assert strings[order].tolist() == sorted(strings.tolist())
    string_merge.restore_prefixes(front_coded, lcps)
    assert (front_coded == strings).all()


def test_substring_dedup_matches_brute_force(spark, sample_dir, tmp_path):
    long_text = generate_text(1, 60_000)
    unique_chars = "".join(map(chr, range(33, 133)))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:300_000],
        "z" * 400_000,
        "z" * 50,
        "z" * 49,
    ]
    texts += [
        unique_chars[:30],
        unique_chars[30:],
        unique_chars[:79],
        "é" * 30 + "è",
        "é" * 31,
        unique_chars[30:79] + "!",
    ]
    rows = [row[:2] for row in load_sample_documents(sample_dir)] + list(
        enumerate(texts, 2000)
    )
    rows += [
        *generate_overlapping_rows(1, 200),
        (None, long_text[:90]),
        *[(None, generate_text(3, 20))] * 2,
        rows[0],
    ]
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, data, spans, remaining in brute_force_dedup(rows, 50)
    ]
    assert to_sorted_tuples(
        substring_dedup(spark, write_documents(tmp_path, rows)).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("min_bytes", "anchor_bytes", "fan_out"), [(50, 16, 3), (13, 8, 8)]
)
def test_merge_levels_and_hot_anchors_do_not_change_results(
    spark, tmp_path, min_bytes, anchor_bytes, fan_out
):
    phrase = "a frequent phrase of forty bytes or thereabouts"
    rows = generate_overlapping_rows(2, 300)
    rows += [
        (n, f"{generate_text(n, 4)} {phrase} {generate_text(-n, 4)}")
        for n in range(300)
    ]
    docs = documents(spark, tmp_path, rows).repartition(7, "text")
    deduplicated = remove_repeated_passages(
        docs, min_bytes, anchor_bytes, 128, fan_out
    ).collect()
    actual = (
        (row.doc_id, [*map(tuple, row.removed)], bytes(row.remaining))
        for row in deduplicated
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (n, spans, remaining)
        for n, _, spans, remaining in brute_force_dedup(rows, min_bytes)
    )


def test_hot_anchor_detection_reduces_bucket_skew(spark):
    rng = random.Random(1)
    scheme = SuffixScheme(50, 16)
    phrase = b"a frequent phrase of some forty bytes"
    texts = [rng.randbytes(60) + phrase + rng.randbytes(60) for _ in range(400)]
    ids = np.arange(len(texts))
    table = pa.table({"doc_id": ids, "variant": ids.astype(np.int32), "content": texts})

    def max_bucket_size(hot_anchors):
        parts = list(scheme.extract(Texts.of(pa.array(texts)), ids, ids, hot_anchors))
        hashes = scheme.bucket_hashes(Suffixes.concatenate(parts).strings)
        return np.unique(hashes, return_counts=True)[1].max()

    assert max_bucket_size(np.empty(0, np.uint64)) > 300
    assert (
        max_bucket_size(find_hot_anchors(spark.createDataFrame(table), scheme, 128))
        < 64
    )


def test_merge_levels_grow_logarithmically_with_bucket_count():
    networks = [MergeNetwork.of(buckets, 512) for buckets in (0, 512, 513, 20_000_000)]
    assert [(net.fan_out, net.levels) for net in networks] == [
        (1, 1),
        (512, 1),
        (23, 2),
        (272, 3),
    ]


@pytest.mark.parametrize("buckets", [0, 1, 1024, 1025, 6400, 20_000_000])
def test_each_pass_shuffles_at_most_half_the_runs(buckets):
    passes, network = plan_passes(buckets, 512, 2)
    assert passes * network.size >= buckets and network.levels / passes <= 0.5


def test_suffixes_are_sharded_evenly():
    texts = Texts.of(pa.array([generate_text(n, 3000) for n in range(10)]))
    ids = np.arange(10)

    def extract_positions(*shard_args):
        parts = SuffixScheme(50, 16, *shard_args).extract(
            texts, ids, ids, np.empty(0, np.uint64)
        )
        return Suffixes.concatenate(list(parts)).places.tolist()

    all_positions = extract_positions()
    shards = [extract_positions(4, shard) for shard in range(4)]
    assert sorted(position for shard in shards for position in shard) == sorted(
        all_positions
    )
    assert list(map(len, shards)) == pytest.approx(
        [len(all_positions) / 4] * 4, rel=0.1
    )


def test_empty_input(spark, tmp_path):
    assert substring_dedup(spark, write_documents(tmp_path, [])).collect() == []
