"""Test the quality classifier and language identifier on held-out rows and known synthetic rules."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import struct

from marginloom.llm import queries
from marginloom.llm.language_id import LanguageIdentifier, fit_svm
from marginloom.llm.quality_classifier import QualityClassifier
from marginloom.llm.rule_ensemble import fit_lasso, fit_rule_ensemble, evaluate_rule
from marginloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_by_key, sample_dir

# Synthetic syllables. The first three languages differ by only one syllable.
SYLLABLES = {
    "es": "ra do mi ta ci lo ñe",
    "pt": "ra do mi ta ci lo ção",
    "it": "ra do mi ta ci lo zzi",
    "de": "sch ung ge keit ver",
    "xx": "ку ло ва ни",
}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((30, 2000)) < 0.4
    labels = (rng.random(2000) < 0.15 + 0.5 * features[0] + 0.3 * features[1]).astype(
        int
    )
    intercept, *weights = fit_lasso(list(features), labels, penalty=0.02)
    residuals = 1 / (1 + np.exp(-intercept - weights @ features.astype(float))) - labels
    gradients = features @ residuals / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *gradients[:2]] == pytest.approx(
        [0, -0.02, -0.02], abs=1e-4
    )
    assert abs(gradients[2:]).max() < 0.02


def test_rule_ensemble_learns_conjunction_and_compiles_to_spark(spark):
    values = np.random.default_rng(1).random((3, 3000))
    features = dict(zip("abc", values))
    labels = (values[0] > 0.4) & (values[1] <= 0.7)
    ensemble = fit_rule_ensemble(
        {n: v[:2000] for n, v in features.items()}, 1 * labels[:2000]
    )
    log_odds = ensemble.intercept + sum(
        w * evaluate_rule(r, features) for r, w in ensemble.weights.items()
    )
    assert ((log_odds > 0) == labels)[2000:].mean() > 0.99
    assert len(ensemble.weights) < 20
    df = create_local_dataframe(
        spark, values.T.tolist(), "a double, b double, c double"
    )
    spark_probs = df.select(ensemble.probability(struct("a", "b", "c"))).collect()
    assert [value for (value,) in spark_probs] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_quality_scores_predict_held_out_labels(spark):
    result = queries.quality_scores(spark, sample_dir("sf0.01"))
    scored = collect_by_key(result, "doc_id")
    assert len(scored) == 1000
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row for row in read_sample_rows("labels") if scored[row["doc_id"]]["held_out"]
    ]
    is_correct = [
        scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out
    ]
    assert np.mean(is_correct) > 0.96
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rows = make_documents(
        generate_text(n) if n % 2 else generate_text(n).replace(" ", "### ")
        for n in range(80)
    )
    label_rows = [
        *((n, n % 2) for n in range(80)),
        (1, None),
        (2, 1),
        (None, 1),
        (500, 0),
    ]
    labels = create_local_dataframe(spark, label_rows, "doc_id bigint, quality int")
    classifier = QualityClassifier.fit(
        add_conflicting_columns(documents(spark, rows * 2)), labels, 60
    )
    accepted_rows = classifier.keep(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in accepted_rows) == list(range(1, 80, 2))
    scored = classifier.score(
        add_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1


def test_long_text_is_not_misclassified_as_repetitive(spark):
    rows = make_documents(
        generate_text(n) if n % 2 else generate_text(n, 12) * 10 for n in range(60)
    )
    labels = create_local_dataframe(
        spark, [(n, n % 2) for n in range(60)], "doc_id bigint, quality int"
    )
    classifier = QualityClassifier.fit(documents(spark, rows), labels)
    long_texts = documents(
        spark, make_documents([generate_text(0, 30_000), generate_text(0, 12) * 2500])
    )
    assert classifier.keep(long_texts).select("doc_id").collect() == [(0,)]


def test_single_class_labels_yield_smoothed_base_rate(spark):
    docs = documents(spark, make_documents(["a", "b", None]))
    labels = create_local_dataframe(
        spark, [(0, 1), (1, 1)], "doc_id bigint, quality int"
    )
    scored = QualityClassifier.fit(docs, labels).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx([0.75] * 3)


def test_classifier_save_load_preserves_rules_and_threshold(spark, tmp_path):
    docs = documents(
        spark,
        make_documents(
            generate_text(n) if n % 2 else generate_text(n, 12) * 10 for n in range(60)
        ),
    )
    labels = create_local_dataframe(
        spark, [(n, n % 2) for n in range(60)], "doc_id bigint, quality int"
    )
    classifier = QualityClassifier.fit(docs, labels, threshold=0.6)
    classifier.save(spark, f"{tmp_path}/quality.json")
    assert classifier.ensemble.weights
    assert QualityClassifier.load(spark, f"{tmp_path}/quality.json") == classifier


def test_svm_maximizes_margin():
    points = np.array([[2.0, 0], [5, 3], [-2, 0], [-4, 1]])
    weights = fit_svm(points, np.array([True, True, False, False]), cost=1000)
    assert weights == pytest.approx([0.5, 0], abs=0.02)


def test_languages_are_identified_on_held_out_documents(spark):
    predictions = collect_by_key(
        queries.identified_languages(spark, sample_dir("sf0.01")), "doc_id"
    )
    held_out = [
        row
        for row in read_sample_rows()
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert sum(row["held_out"] for row in predictions.values()) == len(held_out)
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.97
    )
    assert len(predictions) == 1000 and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    """Fit a language identifier on an imbalanced corpus dominated by one language."""
    rows = [
        {"doc_id": n, "text": generate_text(n, 60, syllables), "lang": lang}
        for lang, syllables in SYLLABLES.items()
        for n in range(900 if lang == "es" else 12)
    ]
    rows += [
        rows[0],
        {"text": "no language"},
        {"text": "42", "lang": "zz"},
        {"lang": "zz"},
    ]
    return LanguageIdentifier.fit(
        add_conflicting_columns(documents(spark, rows)), max_rows=80
    )


def test_identifier_distinguishes_languages_within_a_family(spark, identifier):
    assert [(family.name, len(family.duels)) for family in identifier.families] == [
        ("Germanic", 0),
        ("Romance", 3),
        ("xx", 0),
    ]
    expected_langs = list(SYLLABLES) * 10
    test_rows = make_documents(
        generate_text(5000 + n, 60, SYLLABLES[lang])
        for n, lang in enumerate(expected_langs)
    )
    predictions = (
        identifier.identify(documents(spark, test_rows)).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == expected_langs


def test_identifier_save_load_preserves_predictions(spark, identifier, tmp_path):
    identifier.save(spark, f"{tmp_path}/languages.json")
    loaded = LanguageIdentifier.load(spark, f"{tmp_path}/languages.json")
    docs = documents(
        spark,
        make_documents(
            generate_text(7000, 60, syllables) for syllables in SYLLABLES.values()
        ),
    )
    assert sorted(loaded.identify(docs).collect()) == sorted(
        identifier.identify(docs).collect()
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = identifier.identify(
        add_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    undetermined = Counter(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    )
    assert undetermined == {(doc_id, 0): 1 for doc_id in (0, 1, 2, 7, None)}
