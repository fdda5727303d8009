"""Tests for text statistics and threshold rules. The low-quality texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from random import Random

import duckdb
import pytest

from marginloom.llm import queries
from marginloom.llm.quality_rules import QualityRules, Threshold
from marginloom.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, sample_dir

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        duplicate_line_count,
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng, parts = Random(0), [
        "a",
        "b",
        "A",
        "a\x01",
        "#é",
        "1",
        " ",
        " ",
        " ",
        "\n",
        "\t",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(300)]
    rows = make_edge_case_rows() + make_documents(texts)
    evaluated_df = QualityRules().judge(
        add_conflicting_columns(documents(spark, rows)), COUNTS
    )
    actual = evaluated_df.select("text", *COUNTS).collect()
    assert Counter(actual) == Counter(
        (row["text"], *compute_expected_counts(row["text"])) for row in rows
    )
    assert len(evaluated_df.columns) == len(set(evaluated_df.columns))


def test_each_low_quality_text_fails_the_expected_rule(spark):
    words = split_words(generate_text(0))
    triples = [" ".join(words[i : i + 3]) for i in range(0, 120, 3)]
    cases = {
        "n_words": " ".join(words[:49]),
        "repeat_word_share": " ".join(words[:40] * 3),
        "symbols_per_word": " | ".join(triples),
        "non_letter_share": " 1234567890123 ".join(triples),
        "capital_share": generate_text(0).upper(),
        "stop_word_share": " ".join(word for word in words if len(word) > 4),
        "dup_line_share": "\nmenu\n".join(triples),
        "bullet_line_share": "".join(f"- {triple}\n" for triple in triples),
        "ellipsis_line_share": "...\n".join(triples),
    }
    docs = documents(spark, make_documents([*cases.values(), " ".join(words[:50])]))
    evaluated_df = (
        QualityRules().judge(docs).orderBy("doc_id").select("failed_rules", "kept")
    )
    assert evaluated_df.collect() == [*(([rule], False) for rule in cases), ([], True)]


def test_threshold_is_inclusive(spark):
    rules = QualityRules([Threshold("repeat_word_share", high=0.5)])
    docs = documents(
        spark, make_documents(["a b c a b c d e f g h i", "a b c a b c d e f g h"])
    )
    assert rules.keep(docs).select("doc_id").collect() == [(0,)]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = QualityRules().keep(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {8: 2, 9: 1, None: 1}
    assert QualityRules().judge(documents(spark, [])).collect() == []


def test_rejects_unknown_statistics():
    with pytest.raises(ValueError, match="beauty"):
        text_statistics(["n_words", "beauty"])


def test_query_matches_reference_sql_and_splits_each_text_once(spark):
    data_dir = sample_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    sql_path = Path(queries.__file__).with_name("sql") / "quality_verdicts.sql"
    expected = connection.sql(sql_path.read_text(encoding="utf-8")).to_arrow_table()
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert not re.search("Exchange|Python|Arrow|Generate", get_executed_plan(result_df))
    assert get_executed_plan(result_df).count("regexp_extract_all") == 1
