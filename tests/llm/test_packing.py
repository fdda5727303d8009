"""Tests for tokenization, cutting-stock planning, and sequence packing round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from marginloom.llm import queries
from marginloom.llm.cutting_stock import plan_bins, solve_relaxation
from marginloom.llm.packing import assemble_sequences, pack_pieces
from marginloom.llm.tokenizing import (
    CachingEncoder,
    tokenize_into_pieces,
    default_tokenizer,
)
from marginloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import sample_dir


def encode_texts(texts: list[str | None], tokenizer_path: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sequence_lengths(pieces: list[Row]) -> list[int]:
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        assert [p.offset for p in sequence] == [
            *accumulate((p.length for p in sequence), initial=0)
        ][:-1]
    return [sum(piece.length for piece in sequence) for sequence in sequences.values()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    tokenizer_path = str(Path(default_tokenizer()).with_name(name))
    parts = ["", " ", "\n", "\t", " ", " ", "\x1f", "a", "'s", "é", ".", "—", "7"]
    texts = ["<|endoftext|> x", *map("".join, product(parts, repeat=4))]
    encoder = CachingEncoder(tokenizer_path)
    for batch in (texts[::2], texts[1::2], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
            batch, tokenizer_path
        )


def test_lp_relaxation_reaches_known_optimum():
    """Use the worked example from Chvátal, "Linear Programming" (1983), chapter 13."""
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97]) * 1000
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(452_250)
    assert pattern_counts @ patterns == pytest.approx(demand)


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    """On this input, first-fit decreasing needs 11 bins for every 9 in the optimal packing."""
    plan = plan_bins({51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}, 100)
    assert plan == {(23, 26, 51): 6 * 10**9, (23, 23, 27, 27): 3 * 10**9}


@pytest.mark.parametrize("seed", range(12))
def test_plan_assigns_each_item_exactly_once(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 65, rng.integers(1, 60)).tolist()
    demand = {size: int(rng.integers(1, 10 ** (seed + 1))) for size in sizes}
    assigned_counts = Counter()
    for pattern, bin_count in plan_bins(demand, 64).items():
        assert sum(pattern) <= 64 and bin_count > 0
        for size in pattern:
            assigned_counts[size] += bin_count
    assert assigned_counts == demand


@pytest.mark.parametrize("length", [16, 1025])
def test_edge_case_documents_round_trip_through_packed_sequences(spark, length):
    rows = make_edge_case_rows()
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(documents(spark, rows)), default_tokenizer(), length
    )
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), length)
    packed_rows = packed_df.collect()
    assert max(get_sequence_lengths(packed_rows)) <= length
    sequences = {}
    for row in assemble_sequences(packed_df, length, pad_id=9).collect():
        sequences[row.sequence_id] = np.frombuffer(row.ids, "<u4").tolist()
        assert sequences[row.sequence_id][row.tokens :] == [9] * (length - row.tokens)
    actual = Counter(
        (p.doc_id, p.start, *sequences[p.sequence_id][p.offset : p.offset + p.length])
        for p in packed_rows
    )
    encoded_docs = encode_texts([row["text"] for row in rows], default_tokenizer())
    assert actual == Counter(
        (row["doc_id"], start, *[*ids, 1][start : start + length])
        for row, ids in zip(rows, encoded_docs)
        for start in range(0, len(ids) + 1, length)
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The invalid byte is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'6120FF62' AS string) AS text")
    (piece,) = tokenize_into_pieces(docs, default_tokenizer()).collect()
    (expected,) = encode_texts(["a \ufffdb"], default_tokenizer())
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 1]


def test_query_packs_all_tokens_with_low_padding(spark):
    rows = read_sample_rows()
    pieces = queries.packed_pieces(spark, sample_dir("sf0.01")).collect()
    encoded_docs = encode_texts([row["text"] for row in rows], default_tokenizer())
    ids_by_doc = {
        row["doc_id"]: np.array([*token_ids, 1], "<u4")
        for row, token_ids in zip(rows, encoded_docs)
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(get_sequence_lengths(pieces))
        <= 2048
        < np.mean(get_sequence_lengths(pieces)) / 0.99
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = create_local_dataframe(
        spark, [(1, 0, length)], "doc_id bigint, start bigint, length bigint"
    )
    with pytest.raises(ValueError, match="length"):
        pack_pieces(pieces_df, 8)
