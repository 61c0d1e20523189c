"""Tests for the corpus report CLI."""

import pytest
from pyspark.errors import AnalysisException

from bankmart.llm.__main__ import main
from tests.llm.corpora import to_sorted_tuples, generate_text, write_documents


def test_writes_report_and_refuses_to_overwrite(spark, tmp_path):
    data_dir = write_documents(tmp_path, [(1, generate_text(1, 80)), (2, "short")])
    output_dir = tmp_path / "report"
    main(["quality_rules", data_dir, str(output_dir)])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["license_scan", data_dir, str(output_dir)])
    report_df = spark.read.parquet(str(output_dir)).select("doc_id", "kept")
    assert to_sorted_tuples(report_df.collect()) == [(1, True), (2, False)]


def test_unknown_report_error_lists_valid_reports(capsys):
    with pytest.raises(SystemExit):
        main(["word_cloud", "data", "output"])
    assert "near_duplicates" in capsys.readouterr().err
