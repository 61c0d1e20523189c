"""Test CSV ingestion and table storage. The malformed lines are synthetic."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bankmart.plans.bronze import preview_rows
from bankmart.sources.csv_lines import CsvFormat
from bankmart.sources.feeds import CAMPAIGNS, CONTACTS, UPLOAD_ARCHIVE
from bankmart.sources.landing import LandingFolder, restore_uploads
from bankmart.sources.merge_table import MergeTable, build_aggregate_rule
from bankmart.sources.storage import materialize, create_scratch_folder
from bankmart.sources.warehouse import Layer
from tests.builders import make_feed_df, make_df, upload
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


def write_landing_file(landing_dir: Path, file_name: str, text: str) -> None:
    """Write a contacts feed file to the landing directory."""
    (landing_dir / CONTACTS.name).mkdir(exist_ok=True)
    (landing_dir / CONTACTS.name / file_name).write_bytes(text.encode())


def padded(*cells):
    return (*cells, *[None] * (6 - len(cells)))


def test_loads_ragged_lines_and_skips_malformed_lines(spark, tmp_path):
    expected_by_line = {
        ',"",NULL,"NULL","2,5", null ': padded(None, None, None, None, "2,5", " null "),
        '"say ""hi""",5" disc, "a,b"': padded('say "hi"', '5" disc', ' "a', 'b"'),
        "1,2,3,4,5,6,7,8": tuple("123456"),
        " ": padded(" "),
        '"' + 'x""' * 50_000 + '"': padded('x"' * 50_000),
    }
    malformed_lines = ["", '"never closed,a', 'a,"odd"quote', '1,2,3,4,5,6,"late']
    write_landing_file(
        tmp_path, "a.csv", "\r\n".join(["header", *malformed_lines, *expected_by_line])
    )
    assert_same_rows(
        LandingFolder(spark, str(tmp_path)).read(CONTACTS), expected_by_line.values()
    )


@pytest.mark.parametrize(
    "task_bytes", [64, 1 << 20], ids=["files split", "files combined"]
)
def test_skips_only_header_line_of_each_file(spark, tmp_path, set_conf, task_bytes):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": task_bytes,
            "spark.sql.files.minPartitionNum": 1,
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    lines = ["same", *map(str, range(60)), "same"]
    for file_name, header in {"a.csv": "same", "b.csv": "", "c.csv": '"broken'}.items():
        write_landing_file(tmp_path, file_name, "\n".join([header, *lines]) + "\n")
    write_landing_file(tmp_path, "empty.csv", "")
    assert_same_rows(
        LandingFolder(spark, str(tmp_path)).read(CONTACTS), map(padded, lines * 3)
    )


def test_reads_custom_csv_format(spark, tmp_path):
    write_landing_file(tmp_path, "a.txt", "'a|b'|-|'it''s'|NULL\n")
    csv_format = CsvFormat(delimiter="|", quote="'", header=False, null_tokens=("-",))
    landing = LandingFolder(spark, str(tmp_path), csv_format)
    assert_same_rows(landing.read(CONTACTS), [padded("a|b", None, "it's", "NULL")])
    assert landing.read(CAMPAIGNS).isEmpty()


def test_list_files_returns_original_names_and_byte_sizes(spark, tmp_path):
    write_landing_file(tmp_path, "a b+c%20.csv", "é\n")
    files_df = LandingFolder(spark, str(tmp_path)).list_files().drop("modified_at")
    assert_same_rows(files_df, [(CONTACTS.name, "a b+c%20.csv", 3)])


def test_large_upload_is_restored_losslessly_as_part_files(spark):
    lines = ["header", *(f"{n},é" for n in range(24))]
    archive_df = make_feed_df(
        spark, UPLOAD_ARCHIVE, upload(CONTACTS.name, "big.csv", *lines)[::-1]
    )
    landing = restore_uploads(archive_df, lines_per_piece=10)

    part_files = sorted(Path(landing.path.removeprefix("file:")).rglob("part-*"))
    original = "".join(line + "\r\n" for line in lines).encode()
    assert len(part_files) == 3
    assert b"".join(part_file.read_bytes() for part_file in part_files) == original
    assert collect_rows(landing.list_files(), "file_name", "size_bytes") == [
        ("big.csv", len(original))
    ]
    assert_same_rows(landing.read(CONTACTS), (padded(str(n), "é") for n in range(24)))


def test_preview_shows_five_raw_rows(spark, hostile_dir):
    preview = collect_rows(preview_rows(spark, hostile_dir))
    assert len(preview) == 5
    assert set(preview) <= set(fetch_sql_rows(hostile_dir, "FROM customer_products"))


def test_append_resolves_columns_by_position_and_casts_types(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), "layer")
    layer.create("t", "id int, amount decimal(5,2)")
    layer.append("t", make_df(spark, "id string", [("1.5",)]), ["amount"])
    layer.append("t", make_df(spark, "amount string, id int", [("7", 2)]))
    assert_same_rows(layer.read("t"), [(None, Decimal("1.50")), (7, Decimal("2.00"))])
    with pytest.raises(ValueError, match="cannot put"):
        layer.append("t", make_df(spark, "id int", [(1,)]), ["typo"])
    assert layer.create("t", "id int").isEmpty()


def make_sum_table(spark, table_dir: Path, **options) -> MergeTable:
    """Create a table that sums `n` per `id`, so a lost or duplicated batch changes the totals."""
    rule = build_aggregate_rule(["id"], {"n": "sum"})
    return MergeTable(spark, str(table_dir), "id int, n bigint", rule, **options)


def test_batches_merge_exactly_once_across_replays_and_compaction(spark, tmp_path):
    table = make_sum_table(spark, tmp_path, compact_every=2)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.merge(
            make_df(spark, table.schema, [(1, 10**batch_id), (batch_id + 2, 1)]),
            batch_id,
        )
    assert_same_rows(table.read(), [(1, 11111), *((n, 1) for n in range(2, 7))])
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_dirs == {"snapshot-3", "batch-4"}
    superseded_dirs = [Path(path).name for path in table.superseded_folders()]
    assert superseded_dirs == ["batch-0", "batch-1", "batch-2", "batch-3", "snapshot-1"]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = make_sum_table(spark, tmp_path)
    batch_df = make_df(spark, table.schema, [(1, 1)])
    table.merge(batch_df)
    failing_df = spark.range(3).withColumns(
        {"id": F.lit(1), "n": F.raise_error("lost").cast("long")}
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df)
    assert_same_rows(table.read(), [(1, 1)])
    table.merge(batch_df)
    assert_same_rows(table.read(), [(1, 2)])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
