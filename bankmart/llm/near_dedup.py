"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated into one node, so copies add no work.
2. Nodes that share an LSH key form a bucket. Buckets with the same minimum node are merged into one
   candidate group, so a node's text is shuffled to a few groups rather than to every hash table.
3. Groups are verified in blocks of bounded size, which emit only edges that merge components.
4. Pairs left unconnected in a multi-block group are resolved exactly by prefix filtering: two
   sets can only match if they share one of their rarest shingles. This prunes documents that
   share only boilerplate, without comparing them.
5. The connected components of the resulting graph are the duplicate clusters.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.columns import (
    make_batch_udf,
    named,
    build_struct_array,
    text_or_empty,
)
from bankmart.llm.minhash import Banding, ShingleSets
from bankmart.operators.graph import connected_components
from bankmart.operators.joins import skew_aware_join, unique_column_name
from bankmart.sources.storage import Scratch

# For block sizing, a set counts as one document plus one more per this many shingles.
_SHINGLES_PER_DOCUMENT = 2000
_SKETCH_TYPE = "n_shingles bigint, digest binary, keys array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        min_percent: Minimum Jaccard similarity for a match, as a percentage.
        block_size: Approximate number of typical-length documents a task compares at a time.
    """

    shingle_words: int = 5
    min_percent: int = 80
    banding: Banding = Banding()
    block_size: int = 256

    def __post_init__(self):
        if (
            min(self.shingle_words, self.min_percent, self.block_size) < 1
            or self.min_percent > 100
        ):
            raise ValueError("sizes must be positive, and min_percent from 1 to 100")


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and rows with that id are
    kept. There are no false positives; ``Banding.miss_probability`` gives the false negative rate.

    A null text or one without words has no shingles and matches nothing. Rows with duplicate ids
    are each evaluated on their own text. A row with a null id is kept only if all ids in its
    component are null. Empty input produces empty output.
    """
    return _assign_components(docs, config, id_col, text_col).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as kept, unchanged."""
    join_key = unique_column_name("row_key", docs)
    duplicates = _assign_components(docs, config, id_col, text_col).filter(
        ~F.col("kept")
    )
    keyed_docs = docs.withColumn(join_key, _row_key(id_col, text_col))
    duplicate_keys = duplicates.select(F.col("row_key").alias(join_key)).distinct()
    return skew_aware_join(keyed_docs, duplicate_keys, [join_key], "left_anti").drop(
        join_key
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null row key from the id and a hash of the text."""
    return F.concat_ws(":", named(id_col), F.xxhash64(text_or_empty(text_col)))


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, config.shingle_words)
        keys = sets.collection_keys(config.banding)
        return build_struct_array(
            n_shingles=sets.sizes, digest=sets.digests(), keys=keys
        )

    sketch_udf = make_batch_udf(lambda: compute_sketches, _SKETCH_TYPE)
    texts = docs.select(
        _row_key(id_col, text_col), named(id_col), text_or_empty(text_col)
    ).toDF("row_key", "doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        sketched = texts.select(
            "row_key", "doc_id", sketch_udf(F.col("text")).alias("sketch")
        )
        sketches = scratch.keep(
            scratch.store(sketched.select("row_key", "doc_id", "sketch.*"))
        )
        nodes = scratch.keep(scratch.store(_deduplicate_shingle_sets(sketches)))
        roots = _SimilarityLinker(config, scratch).components(nodes, texts)

    labeled_nodes = _update_component_labels(nodes, roots).select(
        "digest", "doc_id", "label"
    )
    min_ids = labeled_nodes.groupBy("label").agg(F.min("doc_id").alias("lowest"))
    min_id_by_digest = skew_aware_join(labeled_nodes, min_ids, ["label"]).select(
        "digest", "lowest"
    )
    component_id = F.coalesce("lowest", "doc_id")
    return skew_aware_join(sketches, min_id_by_digest, ["digest"]).select(
        "row_key",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its minimum id and row key."""
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "row_key", "keys")))
        .sortWithinPartitions("digest")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _update_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Set ``label`` to the root of each node's component."""
    nodes_with_roots = skew_aware_join(nodes, roots, ["node"])
    return nodes_with_roots.withColumn("label", F.coalesce("root", "node")).drop("root")


class _SimilarityLinker:
    """Builds the similarity graph. Nodes with the same ``label`` are already connected."""

    def __init__(self, config: SimilarityConfig, scratch: Scratch):
        self._similarity = config
        self._store = scratch.store

    def components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the component ``root`` of each ``node`` connected to a lower-numbered node."""
        nodes = nodes.withColumn("label", F.col("node"))
        members = self._groups(self._store(_build_lsh_keys(nodes)))
        member_keys = nodes.join(members, "node", "left_semi").select("row_key", "node")
        matched = skew_aware_join(texts, member_keys, ["row_key"], "inner").select(
            "node", "text"
        )
        texts = self._store(matched.dropDuplicates(["node"]))

        edges = self._store(self._verify(assign_leader_tiles(members), texts))
        roots = connected_components(edges, "one", "other")
        unresolved = self._store(
            _find_unresolved_nodes(
                _update_component_labels(members.filter(F.col("blocks") > 1), roots)
            )
        )
        if unresolved.isEmpty():
            return roots
        candidates = self._groups(
            self._store(self._rarest_shingles(unresolved.join(texts, "node")))
        )
        new_edges = self._store(self._verify(_assign_pairwise_tiles(candidates), texts))
        if new_edges.isEmpty():
            return roots
        return connected_components(
            new_edges.union(roots.select("node", "root")), "one", "other"
        )

    def _groups(self, nodes: DataFrame) -> DataFrame:
        """Return the members of each ``leader``'s group and the number of ``blocks`` it needs.

        ``outer_blocks`` is the block count for members not yet connected to the leader.
        """
        members = (
            _find_shared_keys(nodes)
            .select("leader", "node", "label", "n_shingles")
            .distinct()
        )
        weight = (
            1 + F.col("n_shingles") / _SHINGLES_PER_DOCUMENT
        ) / self._similarity.block_size
        outer_weight = F.when(F.col("label") != F.col("leader"), weight)
        members = self._store(members)
        block_counts = members.groupBy("leader").agg(
            F.ceil(F.sum(weight)).alias("blocks"),
            F.ceil(F.sum(outer_weight)).alias("outer_blocks"),
        )
        return self._store(skew_aware_join(members, block_counts, ["leader"], "inner"))

    def _rarest_shingles(self, nodes: DataFrame) -> DataFrame:
        """Return each node's prefix shingles as ``keys``. Any new match must share one of them.

        Shingles are ordered by ascending frequency, with those unique to one component first.
        """
        shingle_words = self._similarity.shingle_words
        min_percent = self._similarity.min_percent
        shingle_udf = make_batch_udf(
            lambda: lambda texts: ShingleSets.of(texts, shingle_words).to_arrow(),
            "array<bigint>",
        )
        shingled = self._store(
            nodes.withColumn("keys", shingle_udf(F.col("text"))).drop("text")
        )
        keys_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "key")))[
            "key"
        ]
        max_misses = F.size("keys") - F.ceil(
            F.col("n_shingles") * min_percent / 100
        ).cast("int")
        return (
            _find_shared_keys(shingled)
            .groupBy("node", "label", "n_shingles")
            .agg(keys_by_frequency.alias("keys"))
            .filter(max_misses >= 0)
            .withColumn("keys", F.slice("keys", 1, max_misses + 1))
        )

    def _verify(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare full shingle sets within each ``tile`` and return (``one``, ``other``) edges."""
        shingle_words = self._similarity.shingle_words
        min_percent = self._similarity.min_percent

        def find_edges(tile: pa.Table) -> pa.Table:
            sets = ShingleSets.of(tile["text"].combine_chunks(), shingle_words)
            edges = list(sets.spanning_links(tile["label"].to_numpy(), min_percent))
            endpoints = (
                pa.array([edge[side] for edge in edges], pa.int64()) for side in (0, 1)
            )
            return pa.table(list(endpoints), names=["one", "other"])

        return (
            skew_aware_join(
                assignments.select("leader", "tile", "node", "label"),
                texts,
                ["node"],
                "inner",
            )
            .groupBy("leader", "tile")
            .applyInArrow(find_edges, "one bigint, other bigint")
        )


def _find_shared_keys(nodes: DataFrame) -> DataFrame:
    """Explode each node's ``keys``, keeping those shared with a node that has a different label.

    ``holders`` is the number of nodes with the key, and ``leader`` is their minimum label.
    """
    node_keys = nodes.select(
        "node", "label", "n_shingles", F.explode("keys").alias("key")
    )
    buckets = (
        node_keys.groupBy("key")
        .agg(F.min("label"), F.max("label"), F.count("*"))
        .toDF("key", "leader", "last", "holders")
        .filter(F.col("leader") != F.col("last"))
        .drop("last")
    )
    return skew_aware_join(node_keys, buckets, ["key"], "inner")


def _build_lsh_keys(nodes: DataFrame) -> DataFrame:
    """Hash each pair of a node's collection keys. Unshared keys cannot match and are skipped."""
    keys = F.col("keys")

    def hash_with_preceding_keys(key: Column, index: Column) -> Column:
        return F.transform(
            F.slice(keys, 1, index), lambda prev_key: F.xxhash64(prev_key, key)
        )

    return (
        _find_shared_keys(nodes)
        .groupBy("node", "label", "n_shingles")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .filter(F.size(keys) > 1)
        .withColumn("keys", F.flatten(F.transform(keys, hash_with_preceding_keys)))
    )


def assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one tile of its group and replicate the leader to every non-empty tile.

    The leader's rows are derived from the tiles rather than from its own row. In a skewed group
    they therefore start out in many tasks, so the join that replicates its text can be split.
    """
    leader = F.col("leader")
    tile = F.pmod(F.xxhash64("leader", "node"), "blocks").alias("tile")
    assignments = members.filter(F.col("node") != leader).select(
        leader, tile, "node", "label"
    )
    tiles = assignments.select("leader", "tile").distinct()
    return assignments.unionByName(tiles.withColumns({"node": leader, "label": leader}))


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the distinct nodes of groups that still span multiple components."""
    groups = members.groupBy("leader").agg(
        (F.min("label") != F.max("label")).alias("is_open")
    )
    unresolved = skew_aware_join(
        members, groups.filter("is_open"), ["leader"], "left_semi"
    )
    return unresolved.select("node", "label", "n_shingles").distinct()


def _assign_pairwise_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that every pair in a group shares one, unless both have the leader's label.

    Members with the leader's label go to inner blocks, which are numbered after the outer blocks
    and are never paired with each other.
    """
    n_outer = F.col("outer_blocks")
    node_hash = F.xxhash64("leader", "node")
    n_blocks = F.col("blocks") + 1
    is_inner = F.col("label") == F.col("leader")
    block = F.when(is_inner, n_outer + F.pmod(node_hash, n_blocks - n_outer)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_blocks = F.array_remove(
        F.sequence(F.lit(0), F.when(is_inner, n_outer).otherwise(n_blocks) - 1), block
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * n_blocks + F.greatest(block, other),
    )
    return members.withColumn("tile", F.explode(tiles))
