"""Tokenization and hash keys for words and word pairs.

A text is tokenized into its words, with ASCII letters lowercased, followed by an end-of-text token.
That token also serves as the context of a text's first word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marginloom.llm.batches import split_lowercase_words
from marginloom.llm.language_model.parcels import to_records

WORD_KEY_DTYPE = np.dtype("<u8")
# Wide enough for the few million pairs in a shard. About one lookup in 10^8 hits a hash collision.
PAIR_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of several texts, encoded as indices into the hash keys in ``words``."""

    words: np.ndarray
    stream: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words, lengths = split_lowercase_words(texts)
        encoded = words.dictionary_encode()
        vocabulary = [
            b"",
            *encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        ]
        keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), WORD_KEY_DTYPE, len(vocabulary)
        )
        stream = np.insert(encoded.indices.to_numpy() + 1, np.cumsum(lengths), 0)
        # Release memory that Arrow's pool would otherwise retain while NumPy allocates its own.
        del words, encoded
        pa.default_memory_pool().release_unused()
        return cls(keys, stream, lengths + 1)

    def pair_codes(self) -> np.ndarray:
        """Pack each (context, token) pair into one integer that ``split_codes`` can unpack."""
        return np.roll(self.stream, 1).astype(np.int64) << 32 | self.stream


def split_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (codes >> 32).astype(np.int32), codes.astype(np.int32)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def argsort_by_pair_shard(
    contexts: np.ndarray, words: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort pairs by shard, and the sorted shard IDs.

    Sharding uses a second hash so that pair keys retain their full entropy within a shard.
    """
    shard_ids = get_shard_ids(hash_pairs(words, ~contexts), num_shards)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    return order, shard_ids[order]


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    hashes = contexts * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 29
    hashes += words
    return hashes


def to_pair_keys(hashes: np.ndarray) -> np.ndarray:
    """Build pair keys from the upper 48 bits of each hash."""
    return to_records(PAIR_KEY_DTYPE, hashes >> 16, hashes >> 48)


def pair_keys_to_ints(keys: np.ndarray) -> np.ndarray:
    """Convert structured pair keys to integers for lookup."""
    return keys["high"].astype(np.uint64) << 32 | keys["low"]


def find(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``keys``, or -1 if it is missing."""
    return pc.index_in(pa.array(query_keys), pa.array(keys)).fill_null(-1).to_numpy()
