"""A fitted language model and document scoring.

Each batch of texts looks up its distinct words and pairs only once, so frequent pairs do not skew
the load across shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from marginloom.llm.batches import (
    select_ids_and_texts,
    sizes_to_offsets,
    rebatch_by_bytes,
)
from marginloom.llm.language_model.parcels import (
    MESSAGE_SCHEMA,
    deliver,
    decompress_integers,
    iter_shard_rows,
    compress_integers,
    decode_binary_column,
    unpack_messages,
    pack_messages,
)
from marginloom.llm.language_model.seating import PitmanYorParams
from marginloom.llm.language_model.tokens import (
    PAIR_KEY_DTYPE,
    WORD_KEY_DTYPE,
    Tokens,
    pair_keys_to_ints,
    argsort_by_pair_shard,
    find,
    hash_pairs,
    to_pair_keys,
    get_shard_ids,
    split_codes,
)
from marginloom.session import with_default_conf
from marginloom.sources.scratch import materialize
from marginloom.sources.tables import get_latest_version, new_edition

LOW_DISK_SETTINGS = {
    # Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows are megabytes each, so Parquet must not buffer 100 of them before checking the page size.
    "parquet.page.size.row.check.min": "1",
}
MASS_DTYPE = np.dtype("<f4")

_TABLES = ("words", "pairs")
_BATCHES_SCHEMA = (
    "doc_ids array<bigint>, lengths binary, words binary, stream binary, tokens bigint"
)
_SCORES_SCHEMA = """doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double,
    perplexity double"""


@dataclass(frozen=True)
class ModelSummary:
    """Lightweight model metadata needed by every task.

    ``unseen`` holds, per sample, the parent distribution's probability of an out-of-vocabulary word.
    """

    shards: int
    block_bytes: int
    tokens: int
    vocabulary: int
    contexts: PitmanYorParams
    parent: PitmanYorParams
    unseen: tuple[float, ...]

    @property
    def word_entry(self) -> np.dtype:
        """The dtype of a word's count and its per-sample context table count and parent probability."""
        sample_shape = (len(self.unseen),)
        return np.dtype(
            [
                ("count", "<i8"),
                ("tables", MASS_DTYPE, sample_shape),
                ("chance", MASS_DTYPE, sample_shape),
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A bigram model stored as rows of ``keys`` and ``entries`` for each shard.

    A pair's entry is its count minus the discount times its table count, averaged over the samples.
    All singleton pairs share the same value, so ``lone`` stores only their sorted, delta-encoded
    keys.
    """

    summary: ModelSummary
    words: DataFrame
    pairs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the latest model version saved under ``path``."""
        version = get_latest_version(spark, path)
        level_params = {
            name: PitmanYorParams(**version.notes[name])
            for name in ("contexts", "parent")
        }
        summary = ModelSummary(
            **version.notes | level_params | {"unseen": tuple(version.notes["unseen"])}
        )
        return cls(
            summary, *(spark.read.parquet(f"{version.path}/{t}") for t in _TABLES)
        )

    def save(self, path: str) -> None:
        """Save the model under ``path``, replacing any previously saved model."""
        with new_edition(
            self.words.sparkSession, path, **asdict(self.summary)
        ) as version_dir:
            for table in _TABLES:
                getattr(self, table).write.parquet(f"{version_dir}/{table}")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the likelihood of its full text.

        ``score`` is the log10 likelihood, with each token's probability averaged over the samples,
        and ``perplexity`` is per token. ``unigram_score`` is a baseline from a unigram model with
        add-one smoothing. ``n_known`` counts how many of the ``n_tokens`` were seen in training.

        Null or empty text is scored as a single end-of-text token. Duplicate rows get equal scores.
        """
        with with_default_conf(docs.sparkSession, LOW_DISK_SETTINGS):
            batches = materialize(
                select_ids_and_texts(docs)
                .mapInArrow(partial(_tokenize_batches, self.summary), _BATCHES_SCHEMA)
                .selectExpr("*", "monotonically_increasing_id() AS shard")
            )
            pairs = self._look_up(
                batches.drop("doc_ids"), self.pairs, _emit_pair_requests, _lookup_pairs
            )
            words = self._look_up(
                batches.drop("stream"), self.words, _emit_word_requests, _lookup_words
            )
        responses = pairs.selectExpr("*", "TRUE AS of_pairs").union(
            words.selectExpr("*", "FALSE")
        )
        return deliver(
            responses, batches, partial(_score_batch, self.summary), _SCORES_SCHEMA
        )

    def _look_up(
        self,
        batches: DataFrame,
        lookup_df: DataFrame,
        request_fn: Callable,
        lookup_fn: Callable,
    ) -> DataFrame:
        """Run a sharded lookup, replicating shards when the corpus is large relative to the model."""
        summary = self.summary
        (num_tokens,) = batches.selectExpr("coalesce(sum(tokens), 0)").first()
        num_replicas = 4 * num_tokens // (summary.shards * summary.block_bytes) + 1
        requests = batches.mapInArrow(partial(request_fn, summary), MESSAGE_SCHEMA)
        return materialize(
            deliver(
                requests.selectExpr(
                    "*", f"pmod(xxhash64(sender), {num_replicas}) AS copy"
                ),
                lookup_df.selectExpr(
                    "*", f"explode(sequence(0L, {num_replicas - 1}L)) AS copy"
                ),
                partial(lookup_fn, summary),
                MESSAGE_SCHEMA,
                "copy",
            )
        )


def _tokenize_batches(
    summary: ModelSummary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, summary.block_bytes):
        tokens = Tokens.of(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [tokens.lengths.astype("<i8").tobytes()],
                "words": [tokens.words.tobytes()],
                "stream": [compress_integers(tokens.stream.astype("<i4"))],
                "tokens": [len(tokens.stream)],
            }
        )


def _load_tokens(row: pa.Table | pa.RecordBatch) -> Tokens:
    stream = decompress_integers(row["stream"][0], "<i4")
    return Tokens(
        decode_binary_column(row, "words", WORD_KEY_DTYPE),
        stream,
        decode_binary_column(row, "lengths", "<i8"),
    )


def _emit_word_requests(
    summary: ModelSummary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sender, row in iter_shard_rows(batches):
        words = np.sort(decode_binary_column(row, "words", WORD_KEY_DTYPE))
        yield from pack_messages(
            words, get_shard_ids(words, summary.shards), sender
        ).to_batches()


def _emit_pair_requests(
    summary: ModelSummary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sender, row in iter_shard_rows(batches):
        tokens = _load_tokens(row)
        codes, _ = np.unique(tokens.pair_codes(), return_counts=True)
        contexts, words = (tokens.words[indices] for indices in split_codes(codes))
        order, shard_ids = argsort_by_pair_shard(contexts, words, summary.shards)
        yield from pack_messages(
            to_pair_keys(hash_pairs(contexts, words)[order]), shard_ids, sender
        ).to_batches()


def _lookup_words(
    summary: ModelSummary, shard: int, parcels: pa.Table, own: pa.Table
) -> pa.Table:
    query_keys, senders = unpack_messages(parcels, WORD_KEY_DTYPE)
    oov_entry = np.array([(0, 0, summary.unseen)], summary.word_entry)
    entries = np.append(
        decode_binary_column(own, "entries", summary.word_entry), oov_entry
    )
    return pack_messages(
        entries.take(
            find(decode_binary_column(own, "keys", WORD_KEY_DTYPE), query_keys)
        ),
        senders,
        shard,
    )


def _lookup_pairs(
    summary: ModelSummary, shard: int, parcels: pa.Table, own: pa.Table
) -> pa.Table:
    query_keys, senders = unpack_messages(parcels, PAIR_KEY_DTYPE)
    singleton_keys = [
        np.cumsum(decompress_integers(deltas, "<u8"))
        for deltas in own["lone"].drop_null()
    ]
    keys = np.concatenate(
        [
            pair_keys_to_ints(decode_binary_column(own, "keys", PAIR_KEY_DTYPE)),
            *singleton_keys,
        ]
    )
    repeated_entries = decode_binary_column(own, "entries", MASS_DTYPE)
    entries = np.append(
        repeated_entries, np.array([1 - summary.contexts.discount, 0], MASS_DTYPE)
    )
    return pack_messages(
        entries[
            np.minimum(find(keys, pair_keys_to_ints(query_keys)), len(repeated_entries))
        ],
        senders,
        shard,
    )


def _score_batch(
    summary: ModelSummary, shard: int, parcels: pa.Table, own: pa.Table
) -> pa.Table:
    tokens = _load_tokens(own)
    is_pair = pc.field("of_pairs")
    entries = np.empty(len(tokens.words), summary.word_entry)
    entries[np.argsort(tokens.words)], _ = unpack_messages(
        parcels.filter(~is_pair), summary.word_entry
    )
    codes, pair_idx = np.unique(tokens.pair_codes(), return_inverse=True)
    context_idx, word_idx = split_codes(codes)
    order, _ = argsort_by_pair_shard(
        tokens.words[context_idx], tokens.words[word_idx], summary.shards
    )
    mass = np.empty(len(codes))
    mass[order], _ = unpack_messages(parcels.filter(is_pair), MASS_DTYPE)

    counts = entries["count"]
    strength = summary.contexts.strength
    discount = summary.contexts.discount
    for tables, parent_probs in zip(entries["tables"].T, entries["chance"].T):
        backoff_weights = (strength + discount * tables.astype(float)) / len(
            summary.unseen
        )
        mass += backoff_weights[context_idx] * parent_probs[word_idx]
    bigram_log_probs = np.log10(mass / (strength + counts)[context_idx])
    unigram_log_probs = np.log10(
        (counts + 1) / (summary.tokens + summary.vocabulary + 1)
    )

    sum_per_doc = partial(
        np.add.reduceat, indices=sizes_to_offsets(tokens.lengths)[:-1]
    )
    score = sum_per_doc(bigram_log_probs[pair_idx])
    return pa.table(
        {
            "doc_id": own["doc_ids"][0].values,
            "n_tokens": tokens.lengths,
            "n_known": sum_per_doc((counts > 0)[tokens.stream], dtype=np.int64),
            "unigram_score": sum_per_doc(unigram_log_probs[tokens.stream]),
            "score": score,
            "perplexity": 10 ** (-score / tokens.lengths),
        }
    )
