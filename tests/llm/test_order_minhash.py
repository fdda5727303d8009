"""Tests for Order MinHash against a reference implementation and on edited texts."""

from __future__ import annotations

import re
import struct
from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest as xxh64

from marginloom.llm.documents import read_documents
from marginloom.llm.order_minhash import OrderMinHash, as_hex, signature_similarity
from marginloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import sample_dir


def chain_hashes(*values: bytes | int) -> int:
    """Hash multiple values as Spark does, seeding each hash with the previous digest."""
    digest = 42
    for value in values:
        digest = xxh64(
            value if isinstance(value, bytes) else struct.pack("<Q", value), digest
        )
    return digest


def compute_expected_signature(text: str | None, sketch: OrderMinHash) -> str:
    words = [word.encode() for word in split_words(text)]
    occurrences = Counter()
    kmers = []
    for position in range(max(len(words) - sketch.k, 0) + 1):
        kmer = chain_hashes(*words[position : position + sketch.k]) >> 31
        kmers.append(
            (position, chain_hashes(kmer << 31 | occurrences[kmer], sketch.seed) >> 31)
        )
        occurrences[kmer] += 1
    slots = []
    for slot in range(sketch.slots):
        origin = slot * 2**64 // sketch.slots + 2**63
        ranked = sorted(
            kmers, key=lambda kmer: ((kmer[1] << 31 | kmer[0]) - origin) % 2**64
        )
        slots.append(
            chain_hashes(*(key for _, key in sorted(ranked[: sketch.tuple_size]))) >> 32
        )
    return "".join(f"{slot:08x}" for slot in slots)


def estimate_similarities(
    spark, sketch: OrderMinHash, text: str, *other_texts: str
) -> list[float]:
    pairs_df = create_local_dataframe(
        spark, [(text, other) for other in other_texts], "a string, b string"
    )
    signatures_df = pairs_df.select(
        sketch.signature("a").alias("x"), sketch.signature("b").alias("y")
    )
    return [
        value
        for (value,) in signatures_df.select(signature_similarity("x", "y")).collect()
    ]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(slots=16), OrderMinHash(1, 3, 7, seed=5)]
)
def test_signatures_match_reference_implementation(spark, sketch):
    rng = Random(0)
    texts = [" ".join(rng.choices("abc", k=length)) for length in range(70)]
    rows = make_edge_case_rows() + make_documents(texts)
    signatures_df = sketch.fingerprint(add_conflicting_columns(documents(spark, rows)))
    expected = [
        (row["text"], compute_expected_signature(row["text"], sketch)) for row in rows
    ]
    assert Counter(
        signatures_df.select("text", as_hex("signature")).collect()
    ) == Counter(expected)


def test_similarity_decreases_as_more_words_are_edited(spark):
    words = split_words(generate_text(0, 1000))
    replacements = split_words(generate_text(1, 1000))
    edited = [
        " ".join(words[:prefix_len] + replacements[prefix_len:])
        for prefix_len in (1000, 950, 800, 500, 0)
    ]
    similarities = estimate_similarities(
        spark, OrderMinHash(slots=256), " ".join(words), *edited
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.02


def test_order_and_repetition_affect_similarity_of_identical_kmer_sets(spark):
    words = [f"w{index}" for index in range(400)]
    text, swapped, doubled = (
        " ".join(w) for w in (words, words[200:] + words[:200], words * 2)
    )
    assert estimate_similarities(
        spark, OrderMinHash(1, 1, 256), text, swapped, doubled
    ) == [
        1,
        pytest.approx(0.5, abs=0.12),
    ]
    assert estimate_similarities(spark, OrderMinHash(1, 2, 256), text, swapped) == [
        pytest.approx(0.5, abs=0.12)
    ]


def test_supports_character_level_kmers(spark):
    text = generate_text(0).replace(" ", "")
    (similarity,) = estimate_similarities(
        spark, OrderMinHash(k=5, unit="(?s)."), text, text[:200] + text[230:]
    )
    assert 0.6 < similarity < 1


def test_fingerprint_avoids_shuffles_and_python_udfs_and_handles_empty_input(spark):
    signatures_df = OrderMinHash().fingerprint(
        read_documents(spark, sample_dir("sf0.001"))
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(signatures_df))
    assert OrderMinHash().fingerprint(documents(spark, [])).collect() == []
