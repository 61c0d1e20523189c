"""Queries that run each corpus operator with production settings on a table in a data directory.

Reports have one row per document or page. They contain counts and digests instead of texts,
spans and token ids, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm import warc
from bankmart.llm.columns import word_count
from bankmart.llm.credentials import STRONG_DETECTORS, scan_secrets
from bankmart.llm.exact_dedup import find_exact_duplicates
from bankmart.llm.language import identify_languages, train_language_model
from bankmart.llm.licenses import scan_licenses
from bankmart.llm.mixing import assign_round_robin_weights, mix_sources
from bankmart.llm.near_dedup import SimilarityConfig, find_near_duplicates
from bankmart.llm.repetition import evaluate_quality
from bankmart.llm.sentence_pieces import encode_and_decode, load_piece_model
from bankmart.llm.substring_dedup import remove_repeated_passages
from bankmart.sources.storage import materialize, create_scratch_folder

# Mixing weights assigned to sources round-robin, and the maximum number of epochs per source.
WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3

NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=4, min_percent=80)
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def documents_path(data_dir: str) -> str:
    """Return the path of the documents table in ``data_dir``."""
    return f"{data_dir}/documents.parquet"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with columns ``doc_id``, ``text``, ``lang`` and ``source``."""
    return spark.read.parquet(documents_path(data_dir))


def is_holdout() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add each text's ``ids``, ``n_tokens``, and digests of the token ids and the decoded text.

    The model is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var.
    """
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = load_piece_model(os.path.join(model_dir, TOKENIZER_MODEL_FILE))
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encode_and_decode(docs, model).withColumns(summary_cols).drop("decoded")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, including repeats."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(
        sizes, assign_round_robin_weights(sizes, WEIGHT_CYCLE), max_epochs=MAX_EPOCHS
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong secret candidates, and list them with their linked findings."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        matches = F.filter("findings", lambda finding: finding.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    strong_findings = F.filter("findings", lambda finding: finding.is_strong)
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in STRONG_DETECTORS),
        F.sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout()))
    )
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate them, and read back each page's record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = warc.write_archives(pages, create_scratch_folder(spark), level=1)
    deduped = warc.deduplicate_archives(
        archives, create_scratch_folder(spark), keep="largest", level=1
    )
    return warc.resolve_revisits(warc.read_captures(deduped)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return find_near_duplicates(read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the token count and digests from an encode/decode round trip of each document."""
    tokenized = tokenize(read_documents(spark, data_dir))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the largest id among those with equal text, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, their spans, and the strictest category."""
    licenses = F.col("licenses")
    spans = F.transform(licenses, lambda x: F.concat_ws(":", x.license, x.start, x.end))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(licenses).cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(licenses.license)), ",").alias(
            "license_ids"
        ),
        "strictest",
        F.array_max(licenses.coverage).alias("best_coverage"),
        F.array_join(spans, ",").alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length, symbol and repetition metrics, and whether it passes."""
    base_rules = F.lit(["too_short", "repeated_phrases"])
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        "n_passage_words",
        "longest_repeat",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that already occur in an earlier document."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
