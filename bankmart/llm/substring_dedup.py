"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. Each task sorts the suffixes of a bounded batch of text and hash-partitions them by their leading
   bytes into front-coded runs. Duplicates within a batch are resolved map-side and not shuffled.
2. The runs are shuffled, and each bucket's runs are merged with LCP loser trees. If there are too
   many buckets to send each a reasonably sized run, merging and repartitioning take several levels.
3. Each bucket's LCP array identifies the windows that occur in an earlier document. Their spans are
   joined back to the texts and removed.

The runs are a few times larger than the input, and every level reshuffles them. The sort therefore
makes several passes over the input, each handling one shard of the suffixes and freeing its shuffle
files before the next starts. This keeps disk usage proportional to the input size.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), and Bingmann,
Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.arrays import (
    Texts,
    lengths_to_offsets,
    mark_run_starts,
    splitmix64,
    build_span_lists,
    merge_spans_by_group,
)
from bankmart.llm.columns import (
    SPANS_TYPE,
    make_batch_udf,
    named,
    configure_arrow_batch_size,
    build_struct_array,
    text_or_empty,
    with_fields,
)
from bankmart.llm.suffix_runs import SPAN_DTYPE, Suffixes, SuffixScheme
from bankmart.operators.joins import skew_aware_join, unique_column_name
from bankmart.operators.skew import get_shuffle_partitions
from bankmart.sources.storage import Scratch

_MAX_DOC_ID = 2**63 - 1
_MESSAGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "run": pa.binary(), "spans": pa.binary()}
)
_MESSAGE_TYPE = "node bigint, run binary, spans binary"
_SPAN_TYPE = "doc_id bigint, variant int, start int, end int"

# Expected sample count for an anchor at the hot-key threshold, which is half a bucket.
_HOT_ANCHOR_SAMPLE_COUNT = 64
# Caps the hot-anchor broadcast at 16 MB. Hot anchors beyond the cap only make their buckets larger.
_MAX_HOT_ANCHORS = 1 << 21


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    anchor_bytes: int = 16,
    suffixes_per_bucket: int = 1 << 18,
    max_fan_out: int = 512,
    passes_per_level: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Adds ``removed``, the maximal removed spans as UTF-8 byte offsets, and ``remaining``, the other
    bytes. Removal may split a character, so ``remaining`` is binary. Duplicates are detected on the
    original input and never cross document boundaries. Repeats within a document are ignored.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Empty input gives empty output. The four tuning parameters below do not
    affect the result.

    Args:
        anchor_bytes: Number of leading bytes that determine a suffix's bucket. Larger values give
            more suffixes, but fewer hot anchors that need skew handling.
        suffixes_per_bucket: Approximate number of suffixes a task sorts or merges at a time.
        max_fan_out: Maximum number of runs those suffixes are partitioned into.
        passes_per_level: Doubling this halves disk usage, but doubles the number of input scans.
    """
    if (
        min(suffixes_per_bucket, passes_per_level) < 1
        or not 2 <= max_fan_out <= 1 << 16
    ):
        raise ValueError(
            "suffixes and passes must be positive, and max_fan_out from 2 to 65536"
        )
    scheme = SuffixScheme(min_bytes, anchor_bytes)
    configure_arrow_batch_size(docs.sparkSession)
    doc_id = F.coalesce(named(id_col).cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_id")
    content = text_or_empty(text_col).cast("binary")
    total_bytes, ids_are_unique = docs.agg(
        F.zeroifnull(F.sum(F.length(content))), F.count("*") == F.count_distinct(doc_id)
    ).first()
    variant = (F.lit(0) if ids_are_unique else F.hash(content)).alias("variant")
    texts_df = docs.select(doc_id, variant, content.alias("content"))

    estimated_suffixes = total_bytes * 2 / (scheme.reach + 2)
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        find_hot_anchors(texts_df, scheme, suffixes_per_bucket)
    )
    num_passes, network = plan_passes(
        estimated_suffixes / suffixes_per_bucket, max_fan_out, passes_per_level
    )
    shards = (
        replace(scheme, shares=num_passes, share=shard_id)
        for shard_id in range(num_passes)
    )
    sorters = (
        _SuffixSorter(shard, network, suffixes_per_bucket, hot_anchors)
        for shard in shards
    )
    with Scratch(docs.sparkSession) as scratch:
        pass_results = [
            scratch.store(_find_repeated_spans(texts_df, sorter)) for sorter in sorters
        ]
        spans_df = reduce(DataFrame.union, map(scratch.keep, pass_results))

    join_key = unique_column_name("text_key", docs)
    spans_col = unique_column_name("found", docs)
    # A text's spans come from all buckets, so map-side aggregation would not shrink the shuffle.
    text_spans_df = (
        spans_df.repartition("doc_id", "variant")
        .groupBy("doc_id", "variant")
        .agg(F.collect_list(F.struct("start", "end")).alias(spans_col))
        .select(F.concat_ws(":", "doc_id", "variant").alias(join_key), spans_col)
    )
    joined_df = skew_aware_join(
        docs.withColumn(join_key, F.concat_ws(":", doc_id, variant)),
        text_spans_df,
        [join_key],
    )
    remove_udf = make_batch_udf(
        lambda: _remove_spans, f"removed {SPANS_TYPE}, remaining binary"
    )
    return with_fields(joined_df, remove_udf(content, F.col(spans_col))).drop(
        join_key, spans_col
    )


def find_hot_anchors(
    texts_df: DataFrame, scheme: SuffixScheme, suffixes_per_bucket: int
) -> np.ndarray:
    """Return the sorted hashes of anchors estimated by sampling to fill at least half a bucket."""

    def extract_anchor_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(
            batches, scheme, np.empty(0, np.uint64), suffixes_per_bucket
        ):
            distinct, _, _ = scheme.settle_equals(*scheme.sort(suffixes))
            yield pa.record_batch(
                {"anchor": scheme.bucket_hashes(distinct.strings).view(np.int64)}
            )

    hot_anchors_df = (
        texts_df.sample(
            fraction=min(1.0, 2 * _HOT_ANCHOR_SAMPLE_COUNT / suffixes_per_bucket),
            seed=1,
        )
        .mapInArrow(extract_anchor_hashes, "anchor bigint")
        .groupBy("anchor")
        .count()
        .filter(F.col("count") >= _HOT_ANCHOR_SAMPLE_COUNT)
        .orderBy(F.desc("count"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class MergeNetwork:
    """A butterfly network with one node per bucket.

    Node and bucket ids have ``levels`` digits in base ``fan_out``. At each level, a node partitions
    its suffixes by one digit of their bucket id and routes them to the nodes that differ from it in
    only that digit. Every node therefore merges about ``fan_out`` runs, regardless of corpus size.
    """

    fan_out: int
    levels: int

    @classmethod
    def of(cls, num_buckets: int, max_fan_out: int) -> "MergeNetwork":
        """Build the network with the fewest levels that has at least ``num_buckets`` buckets."""
        levels = next(
            levels for levels in count(1) if max_fan_out**levels >= num_buckets
        )
        return cls(
            next(base for base in count(1) if base**levels >= num_buckets), levels
        )

    @property
    def size(self) -> int:
        """The number of nodes."""
        return self.fan_out**self.levels

    def digit(self, number: np.ndarray | int, level: int) -> np.ndarray | int:
        """Return the digit of ``number`` used for routing at ``level``."""
        return number // self.fan_out**level % self.fan_out

    def neighbour(self, node: int, level: int, digit: int) -> int:
        """Return the id of ``node`` with its digit at ``level`` replaced by ``digit``."""
        return node + (digit - self.digit(node, level)) * self.fan_out**level


def plan_passes(
    num_buckets: float, max_fan_out: int, passes_per_level: int
) -> tuple[int, MergeNetwork]:
    """Return the number of passes to split the buckets across, and the network for each pass."""
    num_passes = (
        passes_per_level
        * MergeNetwork.of(math.ceil(num_buckets / passes_per_level), max_fan_out).levels
    )
    return num_passes, MergeNetwork.of(math.ceil(num_buckets / num_passes), max_fan_out)


@dataclass(frozen=True)
class _SuffixSorter:
    """Executor-side sort stages. Nodes exchange runs and forward the spans found so far."""

    scheme: SuffixScheme
    network: MergeNetwork
    batch_suffixes: int
    hot: Broadcast

    def start_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each suffix batch a source node, then sort, deduplicate and partition it."""
        for suffixes in _iter_suffix_batches(
            batches, self.scheme, self.hot.value, self.batch_suffixes
        ):
            node = (
                int(splitmix64(suffixes.places[:1].view(np.uint64)).sum())
                % self.network.size
            )
            distinct, _, spans = self.scheme.settle_equals(*self.scheme.sort(suffixes))
            yield from self._deal(node, 0, distinct, spans).to_batches()

    def relay(self, messages: pa.Table, level: int) -> pa.Table:
        """Merge a node's runs and repartition them for the next level."""
        if messages["run"].null_count == len(messages):
            return messages
        distinct, _, spans = self._merge(messages)
        return self._deal(messages["node"][0].as_py(), level, distinct, spans)

    def finish(self, messages: pa.Table) -> pa.Table:
        """Merge a bucket's runs and return its duplicate spans, including those from upstream."""
        if messages["run"].null_count == len(messages):
            spans = _deserialize_spans(messages)
        else:
            distinct, lcps, spans = self._merge(messages)
            spans = np.append(spans, self.scheme.settle_overlaps(distinct, lcps))
        spans = _merge_text_spans(spans)
        return pa.table({name: spans[name] for name in SPAN_DTYPE.names})

    def _merge(self, messages: pa.Table) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        merged = self.scheme.merge(messages["run"].drop_null().to_pylist())
        distinct, lcps, spans = self.scheme.settle_equals(*merged)
        return distinct, lcps, np.append(_deserialize_spans(messages), spans)

    def _deal(
        self, node: int, level: int, sorted_suffixes: Suffixes, spans: np.ndarray
    ) -> pa.Table:
        digits = self.network.digit(
            splitmix64(self.scheme.bucket_hashes(sorted_suffixes.strings)), level
        )
        messages = [
            {"node": self.network.neighbour(node, level, digit), "run": run}
            for digit, run in self.scheme.encode_runs(sorted_suffixes, digits).items()
        ]
        messages.append({"node": node, "spans": _merge_text_spans(spans).tobytes()})
        return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _find_repeated_spans(texts_df: DataFrame, sorter: _SuffixSorter) -> DataFrame:
    """Return possibly overlapping spans that together cover the bytes to remove."""
    # An explicit count stops Spark from coalescing these small but expensive groups into few tasks.
    num_partitions = min(get_shuffle_partitions(texts_df), 2 * sorter.network.size)

    def apply_per_node(
        messages_df: DataFrame, func: Callable, schema: str, *args
    ) -> DataFrame:
        grouped = messages_df.repartition(num_partitions, "node").groupBy("node")
        return grouped.applyInArrow(lambda messages: func(messages, *args), schema)

    # A deterministic order ensures that a retried task builds the same batches as the original.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "variant")
    messages_df = sorted_df.mapInArrow(sorter.start_runs, _MESSAGE_TYPE)
    for level in range(1, sorter.network.levels):
        messages_df = apply_per_node(messages_df, sorter.relay, _MESSAGE_TYPE, level)
    return apply_per_node(messages_df, sorter.finish, _SPAN_TYPE)


def _iter_suffix_batches(
    batches: Iterator[pa.RecordBatch],
    scheme: SuffixScheme,
    hot_anchors: np.ndarray,
    batch_size: int,
) -> Iterator[Suffixes]:
    """Yield a task's suffixes in batches of about ``batch_size``, regardless of text length."""
    buffer, buffered_count = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        for suffixes in scheme.extract(
            Texts.of(batch["content"]), doc_ids, variants, hot_anchors
        ):
            buffer.append(suffixes)
            buffered_count += len(suffixes.places)
            if buffered_count >= batch_size:
                full_batch = Suffixes.concatenate(buffer)
                buffer = []
                buffered_count = 0
                yield full_batch
    if buffered_count:
        yield Suffixes.concatenate(buffer)


def _deserialize_spans(messages: pa.Table) -> np.ndarray:
    return np.frombuffer(
        b"".join(messages["spans"].drop_null().to_pylist()), SPAN_DTYPE
    )


def _merge_text_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text."""
    spans = spans.take(np.lexsort((spans["variant"], spans["doc_id"])))
    is_group_start = mark_run_starts(spans["doc_id"]) | mark_run_starts(
        spans["variant"]
    )
    text_indices, starts, ends = merge_spans_by_group(
        np.cumsum(is_group_start) - 1, spans["start"], spans["end"]
    )
    merged = spans.take(np.flatnonzero(is_group_start)[text_indices])
    merged["start"], merged["end"] = starts, ends
    return merged


def _remove_spans(contents: pa.Array, found: pa.Array) -> pa.Array:
    texts = Texts.of(contents)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(found).fill_null(0).to_numpy()
    )
    span_fields = (field.to_numpy() for field in found.flatten().flatten())
    text_indices, starts, ends = merge_spans_by_group(text_indices, *span_fields)
    boundaries = np.column_stack([starts, ends]) + texts.offsets[text_indices, None]
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_lengths = np.bincount(text_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    remaining = Texts(
        texts.data[keep_mask], texts.offsets - lengths_to_offsets(removed_lengths)
    )
    return build_struct_array(
        removed=build_span_lists(text_indices, starts, ends, len(texts)),
        remaining=remaining.to_arrow().cast(pa.binary()),
    )
