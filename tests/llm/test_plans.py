"""Check the physical plans of operators that must use only built-ins or avoid shuffles."""

import re

import pytest

from bankmart.llm import queries
from bankmart.llm.exact_dedup import drop_exact_duplicates
from bankmart.sources import storage
from tests.llm.corpora import generate_text, write_documents


@pytest.fixture
def plans_of(spark, tmp_path, monkeypatch, capsys):
    """Return a function that captures the plans of a report's intermediate tables and result."""
    dfs, writer = [], storage.replacing_writer
    monkeypatch.setattr(
        storage, "replacing_writer", lambda df: dfs.append(df) or writer(df)
    )

    def explain(report):
        rows = [(n, generate_text(n, 60), "xx", "a") for n in range(9)]
        dfs.append(report(spark, write_documents(tmp_path, rows)))
        for df in dfs:
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["source_mix", "secret_scan", "exact_duplicates"])
def test_no_python_udfs_or_cross_joins(plans_of, name):
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", plans_of(getattr(queries, name))
    )


def test_exact_dedup_shuffles_one_representation_of_each_text(plans_of):
    plan = plans_of(lambda *args: drop_exact_duplicates(queries.read_documents(*args)))
    (shuffle_input,) = re.findall(r"Exchange hashpartitioning\(range.*\n(.*)", plan)
    assert "cargo" in shuffle_input and "content" not in shuffle_input


@pytest.mark.parametrize(
    "name", ["language_id", "sentence_pieces", "license_scan", "quality_rules"]
)
def test_one_python_pass_and_no_shuffle(plans_of, name):
    plan = plans_of(getattr(queries, name))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
