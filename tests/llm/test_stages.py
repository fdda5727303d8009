"""Tests for resuming pipeline stages and for per-stage funnel metrics. The texts are synthetic."""

from __future__ import annotations

import pytest

from marginloom.llm.stages import compute_stage_funnel, run_stages
from tests.llm.corpus import make_documents, write_corpus


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def stopping(spark, docs, data_dir):
    raise RuntimeError("stopped for the test")


@pytest.fixture
def run(spark, tmp_path):
    rows = [
        *make_documents(["é", "bb", None, "dddd"], source="web"),
        {"doc_id": 4, "text": "e"},
    ]
    data_dir = write_corpus(tmp_path, rows, {})

    def run_pipeline(first_stage, second_stage, resume=False):
        stages = [("first", first_stage), ("second", second_stage)]
        return run_stages(spark, stages, data_dir, f"{tmp_path}/stages", resume)

    return run_pipeline


def collect_remaining_ids(results) -> list[int]:
    return sorted(row.doc_id for row in results["second"].collect())


def test_resume_skips_only_completed_stages(run):
    with pytest.raises(RuntimeError):
        run(make_filter_stage("doc_id > 0"), stopping)
    assert collect_remaining_ids(
        run(stopping, make_filter_stage("doc_id < 4"), resume=True)
    ) == [1, 2, 3]
    assert collect_remaining_ids(run(stopping, stopping, resume=True)) == [1, 2, 3]


def test_resume_ignores_stale_output_from_older_runs(run):
    run(make_filter_stage("TRUE"), make_filter_stage("TRUE"))
    with pytest.raises(RuntimeError):
        run(make_filter_stage("doc_id > 2"), stopping)
    assert collect_remaining_ids(
        run(stopping, make_filter_stage("TRUE"), resume=True)
    ) == [3, 4]


def test_funnel_reports_each_source_until_all_rows_are_filtered_out(run):
    assert set(
        compute_stage_funnel(
            run(make_filter_stage("doc_id IN (2, 4)"), make_filter_stage("FALSE"))
        ).collect()
    ) == {
        (0, "input", "web", 4, 8),
        (0, "input", None, 1, 1),
        (1, "first", "web", 1, 0),
        (1, "first", None, 1, 1),
    }
