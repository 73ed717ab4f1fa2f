"""Tests for resuming a multi-stage pipeline after an interruption."""

import pyarrow.parquet as pq
import pytest

from tallyard.llm.stages import run_stages
from tests.building import create_arrow_table
from tests.llm.corpora import DOCUMENTS_SCHEMA


def write_documents(data_dir, n_documents: int) -> None:
    rows = [(doc_id, "text") for doc_id in range(n_documents)]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )


def test_resume_reruns_only_incomplete_stage(spark, tmp_path):
    write_documents(tmp_path, 10)
    calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, data_dir):
            calls.append(condition)
            return docs.filter(condition)

        return stage

    def run_and_collect_ids(last_condition: str) -> list[int]:
        stages = [
            ("even", make_filter_stage("doc_id % 2 = 0")),
            ("last", make_filter_stage(last_condition)),
        ]
        result_df = run_stages(spark, stages, str(tmp_path), str(tmp_path / "out"))
        return sorted(row.doc_id for row in result_df.collect())

    with pytest.raises(Exception, match="stopped midway"):
        run_and_collect_ids("assert_true(doc_id < 5, 'stopped midway') IS NULL")
    calls.clear()
    assert (
        run_and_collect_ids("doc_id > 3")
        == run_and_collect_ids("doc_id > 3")
        == [4, 6, 8]
    )
    assert calls == ["doc_id > 3"]


def test_rejects_checkpoints_from_different_input(spark, tmp_path):
    stages = [("all", lambda spark, docs, data_dir: docs)]
    write_documents(tmp_path, 0)
    assert (
        run_stages(spark, stages, str(tmp_path), str(tmp_path / "out")).collect() == []
    )
    write_documents(tmp_path, 3)
    with pytest.raises(ValueError, match="another input"):
        run_stages(spark, stages, str(tmp_path), str(tmp_path / "out"))
