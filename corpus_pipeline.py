"""From raw documents to a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its output is
written to Parquet before the next stage reads it, so losing an executor only triggers a retry
within one stage. Run with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``, and add
``--work FOLDER`` to checkpoint each stage so that an interrupted run can be resumed.

Every stage except the last passes rows through unmodified, including any extra columns. Empty
input produces empty output.
"""

import argparse
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm import queries
from bankmart.llm.columns import named, word_count
from bankmart.llm.exact_dedup import drop_exact_duplicates
from bankmart.llm.language import identify_languages, train_language_model
from bankmart.llm.mixing import assign_round_robin_weights, mix_sources, explode_copies
from bankmart.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from bankmart.session import get_session
from bankmart.sources.storage import (
    Scratch,
    list_child_names,
    get_fingerprint,
    is_complete,
    write_table,
)

# Minimum posterior probability for a document's language to count as identified.
MIN_LANGUAGE_SCORE = 0.65

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, min_percent=80)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with a low language score, null text or no letters.

    The model is trained on the documents' own labels. If none are labelled, all documents are kept.
    The filter depends only on the text, so duplicate rows are kept or dropped together.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    scored_df = identify_languages(_wrap(docs, "text"), model)
    return _unwrap(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep one row with the largest id.

    Null text equals empty text, null ids rank last, and at most one of any identical rows is kept.
    """
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with null text or no words are always kept, as are all rows that share their cluster's
    smallest id. Rows with a null id are kept only if every id in their cluster is null.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Null text counts as zero words, and sources with no words are dropped. Rows that share an id
    (including null) within a source are counted separately and get the same number of copies.
    """
    sized_df = _wrap(docs, "doc_id", "source", word_count("text").alias("size"))
    weights = assign_round_robin_weights(docs, queries.WEIGHT_CYCLE)
    return _unwrap(
        explode_copies(mix_sources(sized_df, weights, max_epochs=queries.MAX_EPOCHS))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning its token ids and hashes of the ids and the decoded text.

    Null or empty text yields no ids. Duplicate rows are each encoded; extra columns are dropped.
    """
    return queries.tokenize(docs).select(
        "doc_id", "lang", "source", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return one row per document in the mix."""
    docs = source_df = queries.read_documents(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            previous_df, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                scratch.release(previous_df)
        return scratch.keep(docs)


def run_resumably(
    spark: SparkSession, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Return each stage's output by name, checkpointing to ``work_dir`` and skipping completed stages.

    Checkpoints are keyed by a fingerprint of the stage's input, so changed documents are
    reprocessed. Config or model changes are not detected and require a new work directory. Each
    stage attempt writes to its own table, and these tables are never deleted.
    """
    input_path = queries.documents_path(data_dir)
    results = {}
    for name, stage in STAGES:
        input_hash = hashlib.sha256(
            repr(get_fingerprint(spark, input_path)).encode()
        ).hexdigest()[:16]
        stage_dir = f"{work_dir}/{name}/{input_hash}"
        attempt_paths = (
            f"{stage_dir}/{attempt}"
            for attempt in sorted(list_child_names(spark, stage_dir))
        )
        output_path = next(
            (path for path in attempt_paths if is_complete(spark, path)), None
        )
        if output_path is None:
            output_path = f"{stage_dir}/{uuid.uuid4().hex}"
            write_table(
                stage(spark, spark.read.parquet(input_path), data_dir), output_path
            )
        input_path, results[name] = output_path, spark.read.parquet(output_path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the pipeline and write the output."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenised mix")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result, to continue from"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    if args.work:
        results = run_resumably(spark, args.data, args.work)
        for name, stage_df in results.items():
            print(f"{name}: {stage_df.count()} rows")
        *_, mix_df = results.values()
    else:
        mix_df = run(spark, args.data)
    mix_df.write.parquet(args.output)


def _wrap(docs: DataFrame, *input_cols) -> DataFrame:
    """Pack each row into a struct next to ``input_cols``, so operators can't overwrite its columns."""
    return docs.select(
        F.struct(*map(named, docs.columns)).alias("document"), *input_cols
    )


def _unwrap(rows: DataFrame) -> DataFrame:
    return rows.select("document.*")


if __name__ == "__main__":
    main()
