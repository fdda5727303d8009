"""End-to-end tests for the corpus pipeline, plus query tests on an empty corpus."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from marginloom.llm import queries
from marginloom.llm.documents import read_documents
from marginloom.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import sample_dir


def run_stages(spark, docs, data_dir: str) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, data_dir))
        assert name == "packing" or result_df.dtypes == docs.dtypes
        docs = result_df
        results.append(result_df.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = sample_dir("sf0.01")
    results = run_stages(spark, read_documents(spark, data_dir), data_dir)
    high_quality_ids, valid_ids, deduped_ids, mixed_ids, packed_ids = (
        {row.doc_id for row in rows} for rows in results
    )
    assert high_quality_ids > valid_ids > deduped_ids > mixed_ids == packed_ids
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in high_quality_ids)
        for row in read_sample_rows("labels")
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        < 0.02 * confusion_matrix.total()
    )
    word_counts = {row.doc_id: len(split_words(row.text)) for row in results[0]}
    assert len(valid_ids) > 0.98 * sum(count >= 50 for count in word_counts.values())
    assert (
        len({row.text for row in results[2]})
        == len(deduped_ids)
        > 0.85 * len(valid_ids)
    )
    assert (
        0.775
        < sum(word_counts[i] for i in mixed_ids)
        / sum(word_counts[i] for i in deduped_ids)
        < 0.825
    )
    assert len(results[3]) == len(mixed_ids)


def test_published_sequences_match_funnel_document_count(spark, tmp_path):
    output_dir = corpus_pipeline.publish(spark, sample_dir("sf0.001"), str(tmp_path))
    sequences = spark.read.parquet(f"{output_dir}/sequences").collect()
    funnel_rows = (
        spark.read.parquet(f"{output_dir}/funnel")
        .filter("stage = 'mix_sources'")
        .collect()
    )
    packed_ids = {doc_id for sequence in sequences for doc_id in sequence.doc_ids}
    assert len(packed_ids) == sum(row.documents for row in funnel_rows) > 100
    assert {len(sequence.ids) for sequence in sequences} == {4 * 2048}


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows() + [
        {"doc_id": 100 + n, "text": generate_text(100 + n)} for n in range(20)
    ]
    data_dir = write_corpus(tmp_path, rows, {0: None, 8: 1, 9: 1})
    docs = add_conflicting_columns(documents(spark, rows))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, data_dir)
        assert name == "packing" or result_df.dtypes == docs.dtypes
        assert result_df.collect()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicate_groups,
        queries.language_model_scores,
        queries.identified_languages,
        queries.quality_scores,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [], {})).collect() == []
