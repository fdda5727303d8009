"""Tests for temperature mixing: the exponent, token budgets, and sample distribution."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from marginloom.llm.mixing import Mixture, mix_sources, compute_source_weights
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key


def make_corpus(sizes: dict[str | None, int], words=lambda doc_id: 10) -> list[dict]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        {"doc_id": doc_id, "text": "word " * words(doc_id), "source": source}
        for doc_id, source in enumerate(sources)
    ]


def test_exponent_achieves_target_entropy(spark):
    """An exponent of 0.5 turns a 9:1 source ratio into 3:1."""
    target_entropy = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))
    docs = documents(spark, make_corpus({"web": 90, "books": 10}))
    weights = collect_by_key(
        compute_source_weights(docs, Mixture(entropy=target_entropy)), "source"
    )
    assert weights["web"]["exponent"] == pytest.approx(0.5, abs=1e-6)
    assert (weights["web"]["budget"], weights["books"]["budget"]) == (750, 250)


def test_max_epochs_limits_upsampling(spark):
    docs = documents(spark, make_corpus({"web": 90, "books": 10}))
    counts_df = (
        mix_sources(docs, Mixture(entropy=1, max_epochs=2))
        .groupBy("source", "epoch")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        ("books", 0, 10),
        ("books", 1, 10),
        ("web", 0, 80),
    ]


def test_sources_fill_budgets_evenly_regardless_of_partitioning(spark):
    rows = make_corpus(
        {"web": 1500, "": 200, None: 70}, words=lambda doc_id: doc_id % 23
    )
    docs = documents(spark, rows)
    mixture = Mixture(entropy=0.9, max_epochs=9)
    sampled = mix_sources(docs, mixture).orderBy("mix_order").collect()
    assert (
        sampled
        == mix_sources(docs.repartition(5), mixture).orderBy("mix_order").collect()
    )
    for source, allocation in collect_by_key(
        compute_source_weights(docs, mixture), "source"
    ).items():
        source_rows = [row for row in sampled if row.source == source]
        assert (
            abs(
                allocation["budget"]
                - sum(len(split_words(row.text)) for row in source_rows)
            )
            < 22
        )
        full_epochs = allocation["budget"] // allocation["tokens"]
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
        assert sum(row.mix_order < 0.5 for row in source_rows) == pytest.approx(
            len(source_rows) / 2, rel=0.15
        )
    assert 0 <= sampled[0].mix_order and sampled[-1].mix_order < 1
    epochs = [
        [r.doc_id for r in sampled if r.source is None and r.epoch == e]
        for e in range(3)
    ]
    assert (
        len({frozenset(order) for order in epochs}) == 1 < len(set(map(tuple, epochs)))
    )


def test_single_document_sources_fill_the_budget(spark):
    docs = documents(spark, make_corpus({f"site {index}": 1 for index in range(3000)}))
    assert mix_sources(docs, Mixture(budget=0.3)).count() == pytest.approx(
        900, rel=0.08
    )


def test_corpus_meeting_target_entropy_is_not_resampled(spark):
    rows = make_edge_case_rows() + make_documents([None, ""], source="silent")
    mixed_df = mix_sources(
        add_conflicting_columns(documents(spark, rows)), Mixture(entropy=0)
    )
    actual = Counter(mixed_df.select("doc_id", "text", "epoch", "weight").collect())
    assert actual == Counter(
        (row["doc_id"], row["text"], 0, "mine") for row in make_edge_case_rows()
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        Mixture(max_epochs=1, budget=2)
