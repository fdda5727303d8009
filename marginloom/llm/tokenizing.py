"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marginloom.llm.batches import (
    to_binary_array,
    get_byte_buffers,
    select_ids_and_texts,
    sizes_to_offsets,
    rebatch_by_bytes,
    segment_indices,
)

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

_BATCH_TEXT_BYTES = 2**22
_WORD_BATCH_SIZE = 2**13
_MAX_CACHE_BYTES = 2**23

# Lookup table of the bytes that cannot start a whitespace character in UTF-8.
_IS_NON_WHITESPACE = np.arange(256) > ord(" ")
_IS_NON_WHITESPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def default_tokenizer() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into ``max_length`` pieces plus any remainder.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the piece's token offset
    in the document. Null or empty text yields only ``end_id``. Duplicate rows each produce their
    own pieces. Special token strings are encoded as ordinary text. ``tokenizer_file`` must be
    available on every executor.
    """
    if max_length < 1:
        raise ValueError("a piece must hold at least one id")
    return select_ids_and_texts(docs).mapInArrow(
        partial(_tokenize_batches, tokenizer_file, max_length, end_id), PIECES_SCHEMA
    )


def _tokenize_batches(
    tokenizer_file: str, max_length: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_TEXT_BYTES):
        ids, offsets = _get_encoder(tokenizer_file).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets).astype(np.int64) + 1
        doc_idx, piece_idx = segment_indices(-(-token_counts // max_length))
        start = piece_idx * max_length
        length = np.minimum(token_counts[doc_idx] - start, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": token_counts[doc_idx],
                "ids": to_binary_array(
                    ids.astype("<u4", copy=False), sizes_to_offsets(length)
                ),
            }
        )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A plain byte-level tokenizer never merges across the space or newline before a word, so texts
    can be split at those boundaries. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, file: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._id_bytes = _bytes_per_id(json.loads(self._tokenizer.to_str()))
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if self._id_bytes is None:
            return self._ask(texts)
        data, text_offsets = get_byte_buffers(texts)
        word_offsets = _word_starts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        pa.default_memory_pool().release_unused()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        cache_idx = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(len(cache_misses))
        encoded_batches = (
            self._learn(cache_misses.slice(start, _WORD_BATCH_SIZE))
            for start in range(0, len(cache_misses), _WORD_BATCH_SIZE)
        )
        ids = pa.concat_arrays([self._known_ids, *encoded_batches])
        # Frequent words are cached early, so nothing is evicted once the cache is full.
        if ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, cache_misses]),
                ids,
            )
        return ids.take(cache_idx)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding space-prefixed words along with the preceding ones."""
        data, offsets = get_byte_buffers(words)
        padded = np.append(data, np.zeros(2, np.uint8))
        can_concat = (padded[offsets] == ord(" ")) & _IS_NON_WHITESPACE[
            padded[offsets + 1]
        ]
        can_concat &= (offsets > 0) & (np.diff(offsets, append=0) > 1)
        ids, _ = self._ask(to_binary_array(data, offsets[~can_concat]))
        token_offsets = np.searchsorted(sizes_to_offsets(self._id_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        inputs = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets


@lru_cache(maxsize=1)
def _get_encoder(file: str) -> CachingEncoder:
    """Return one encoder per worker process, so that later tasks reuse its word cache."""
    return CachingEncoder(file)


def _bytes_per_id(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model["type"], config["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the word boundary offsets in a buffer of concatenated texts."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    precedes_non_whitespace = _IS_NON_WHITESPACE[data[1:]] & ~is_boundary[1:-1]
    is_line_break = precedes_non_whitespace & (data[:-1] == ord("\n"))
    is_boundary[:-2] |= is_line_break | precedes_non_whitespace & (
        data[:-1] == ord(" ")
    )
    is_boundary[1:-1] |= is_line_break
    return np.flatnonzero(is_boundary)
