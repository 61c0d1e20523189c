"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Extra column names that collide with the operators' temporary and output columns or need quoting.
COLLIDING_COLUMNS = (
    "ids decoded kept score size target copies fields plan source_key row_key text_key found key "
    "content cargo node label row file n_words licenses removed document _route odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "12 34 !!",
    "\0",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here",
    "Stra\N{LATIN SMALL LETTER SHARP S}e \N{KELVIN SIGN} \N{GRINNING FACE} 日本語",
    "two\r\nlines\r\n",
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "Zu", "pe"),
):
    """Generate a text of ``num_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def write_rows(data_dir, table_name, schema, rows, files=3):
    """Write tuples as a multi-file Parquet table, padding with nulls and adding colliding columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in COLLIDING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True)
    for file_index in range(files):
        row_indices = pa.array(range(file_index, len(table), files), pa.int64())
        pq.write_table(table.take(row_indices), path / f"{file_index}.parquet")
    return str(data_dir)


def write_documents(data_dir, rows, files=3):
    """Write ``(doc_id, text, lang, source)`` rows and return the data directory."""
    return write_rows(data_dir, "documents", DOCUMENT_SCHEMA, rows, files)


def documents(spark, data_dir, rows):
    """Write document rows to Parquet and read them back as a DataFrame."""
    return spark.read.parquet(f"{write_documents(data_dir, rows)}/documents.parquet")


def load_sample_documents(sample_dir):
    """Load the sample corpus as ``(doc_id, text, lang, source)`` tuples."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    return list(zip(*table.to_pydict().values()))


def to_sorted_tuples(rows):
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
