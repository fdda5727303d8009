"""Fit the model by counting word pairs and Gibbs sampling their table counts.

Each sweep takes two shuffles. Word shards sample each context's new-table weight and the parent
distribution, which pair shards use to resample their table counts. Those counts are sent back to
the word shards, which resample the parent's table counts. A singleton pair always has one table, so
it is counted once and excluded from sampling.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginloom.llm.batches import select_ids_and_texts, rebatch_by_bytes
from marginloom.llm.language_model.model import (
    LOW_DISK_SETTINGS,
    MASS_DTYPE,
    LanguageModel,
    ModelSummary,
)
from marginloom.llm.language_model.parcels import (
    MESSAGE_SCHEMA,
    deliver,
    to_records,
    iter_shard_rows,
    build_shard_row,
    compress_integers,
    decode_binary_column,
    unpack_messages,
    pack_messages,
)
from marginloom.llm.language_model.seating import (
    PitmanYorParams,
    dish_log_likelihood,
    restaurant_log_likelihood,
)
from marginloom.llm.language_model.tokens import (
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
from marginloom.operators.joins import union_by_name
from marginloom.session import with_default_conf
from marginloom.sources.scratch import materialize, materialized_briefly

_COUNT_DTYPE = np.dtype("<i8")
_PAIR_DTYPE = np.dtype(
    [("context", WORD_KEY_DTYPE), ("word", WORD_KEY_DTYPE), ("count", "<u4")]
)
# A repeated pair, with its words stored as indices into the shard's ``dish_words`` keys.
_DISH_DTYPE = np.dtype(
    [("context", "<u4"), ("word", "<u4"), ("customers", _COUNT_DTYPE)]
)
# A word's frequency, its table count as a context, and its customer count in the parent.
_WORD_COUNTS_DTYPE = np.dtype(
    [
        ("key", WORD_KEY_DTYPE),
        ("count", _COUNT_DTYPE),
        ("tables", _COUNT_DTYPE),
        ("sent", _COUNT_DTYPE),
    ]
)
_SEATING_DTYPE = np.dtype(
    [("tables", _COUNT_DTYPE), ("sent", _COUNT_DTYPE), ("parent_tables", _COUNT_DTYPE)]
)
_WORD_PARAMS_DTYPE = np.dtype([("openness", MASS_DTYPE), ("chance", MASS_DTYPE)])
_ROUTE_DTYPE = np.dtype([("shard", "<i4"), ("word", "<i4")])

_PAIR_COUNTS_SCHEMA = (
    "shard bigint, lone binary, dishes binary, dish_words binary, tallies binary"
)
_WORDS_SCHEMA = "shard bigint, words binary, tokens bigint, vocabulary bigint"
_SWEEP_STATS_SCHEMA = (
    "shard bigint, tables binary, tallies binary, evidence array<double>"
)
_SEATINGS_SCHEMA = """shard bigint, seating binary, routes binary, sent bigint, parent_tables bigint,
    evidence array<double>, parent_evidence array<double>"""
_ENTRIES_SCHEMA = "shard bigint, keys binary, entries binary"


def fit_language_model(
    docs: DataFrame,
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = 2**24,
) -> LanguageModel:
    """Fit a model on all tokens in ``docs``, including duplicate rows and treating null text as empty.

    Discounts and strengths are also sampled during the ``burn_in`` sweeps, then fixed while another
    ``samples`` sweeps are retained. Each task processes about ``block_bytes`` of text at a time,
    regardless of corpus size. An empty corpus gives an empty vocabulary and a score of 0 for any text.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "the burn-in cannot be negative, and one sample at least is needed"
        )
    texts = select_ids_and_texts(docs).select("text")
    (total_bytes,) = texts.selectExpr(
        "coalesce(sum(octet_length(text) + 1), 0)"
    ).first()
    shards = total_bytes // block_bytes + 1
    with with_default_conf(docs.sparkSession, LOW_DISK_SETTINGS), ExitStack() as stack:
        singletons, repeated_pairs, words = _count_ngrams(
            texts, shards, block_bytes, stack
        )
        num_tokens, vocab_size = _sum_columns(words, "tokens", "vocabulary")
        sweep = _SweepContext(seed, shards, vocab_size)
        states = deque([sweep.run(repeated_pairs, words, None, stack)])
        for iteration in range(1, burn_in + samples + 1):
            sweep = sweep.after(
                states[-1], learning=num_tokens > 0 and iteration <= burn_in + 1
            )
            states.append(sweep.run(repeated_pairs, words, states[-1], stack))
            if iteration <= burn_in + 1:
                states.popleft().files.close()
        oov_probs = tuple(sweep.unseen_chance(state) for state in states)
        summary = ModelSummary(
            shards,
            block_bytes,
            num_tokens,
            vocab_size,
            sweep.contexts,
            sweep.parent,
            oov_probs,
        )
        return _build_model(summary, singletons, repeated_pairs, words, states)


def _count_ngrams(
    texts: DataFrame, shards: int, block_bytes: int, stack: ExitStack
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return sharded DataFrames of singleton pairs, repeated pairs and word counts."""
    pairs = texts.mapInArrow(
        partial(_emit_pair_counts, shards, block_bytes), MESSAGE_SCHEMA
    )
    with ExitStack() as local_stack:
        pair_counts = _materialize_scoped(
            pairs.groupBy("shard").applyInArrow(_count_pairs, _PAIR_COUNTS_SCHEMA),
            local_stack,
        )
        words = (
            _emit_word_counts(pair_counts, shards)
            .groupBy("shard")
            .applyInArrow(_count_words, _WORDS_SCHEMA)
        )
        return (
            materialize(pair_counts.select("shard", "lone")),
            _materialize_scoped(
                pair_counts.select("shard", "dishes", "dish_words"), stack
            ),
            _materialize_scoped(words, stack),
        )


def _emit_pair_counts(
    shards: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, block_bytes):
        tokens = Tokens.of(batch["text"])
        codes, counts = np.unique(tokens.pair_codes(), return_counts=True)
        contexts, words = (tokens.words[indices] for indices in split_codes(codes))
        order, shard_ids = argsort_by_pair_shard(contexts, words, shards)
        yield from pack_messages(
            to_records(_PAIR_DTYPE, contexts, words, counts).take(order), shard_ids, 0
        ).to_batches()


def _count_pairs(key: tuple, parcels: pa.Table) -> pa.Table:
    records, _ = unpack_messages(parcels, _PAIR_DTYPE)
    hashes, pair_idx = _unique_with_inverse(
        hash_pairs(records["context"], records["word"])
    )
    counts = _sum_by(pair_idx, records["count"], len(hashes))
    record_idx = np.empty(len(hashes), np.int64)
    record_idx[pair_idx] = np.arange(len(records))
    keys, word_idx = _unique_with_inverse(
        np.append(records["context"][record_idx], records["word"][record_idx])
    )
    word_idx, is_singleton = word_idx.reshape(2, -1), counts == 1
    tables, parent_customers = (
        np.bincount(indices[is_singleton], minlength=len(keys)) for indices in word_idx
    )
    repeated_word_idx, repeated_inverse = _unique_with_inverse(
        word_idx[:, ~is_singleton].ravel()
    )
    return build_shard_row(
        key[0].as_py(),
        lone=compress_integers(
            np.diff(
                pair_keys_to_ints(to_pair_keys(hashes[is_singleton])),
                prepend=np.uint64(0),
            )
        ),
        dishes=to_records(
            _DISH_DTYPE, *repeated_inverse.reshape(2, -1), counts[~is_singleton]
        ),
        dish_words=keys[repeated_word_idx],
        tallies=to_records(
            _WORD_COUNTS_DTYPE,
            keys,
            _sum_by(word_idx[1], counts, len(keys)),
            tables,
            parent_customers,
        ),
    )


def _count_words(key: tuple, parcels: pa.Table) -> pa.Table:
    partial_counts, _ = unpack_messages(parcels, _WORD_COUNTS_DTYPE)
    keys, word_idx = _unique_with_inverse(partial_counts["key"])
    sums = [
        _sum_by(word_idx, partial_counts[field], len(keys))
        for field in _WORD_COUNTS_DTYPE.names[1:]
    ]
    words = to_records(_WORD_COUNTS_DTYPE, keys, *sums)
    return build_shard_row(
        key[0].as_py(), words=words, tokens=sums[0].sum(), vocabulary=len(keys)
    )


def _emit_word_counts(df: DataFrame, shards: int) -> DataFrame:
    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender, row in iter_shard_rows(batches):
            partial_counts = decode_binary_column(row, "tallies", _WORD_COUNTS_DTYPE)
            yield from pack_messages(
                partial_counts, get_shard_ids(partial_counts["key"], shards), sender
            ).to_batches()

    return df.select("shard", "tallies").mapInArrow(emit_messages, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class _SamplerState:
    """The table counts from one sweep, with the parent's total customer and table counts."""

    reports: DataFrame
    seatings: DataFrame
    customers: int
    tables: int
    files: ExitStack


@dataclass(frozen=True)
class _SweepContext:
    """Parameters shared by a sweep's tasks. They fix all random draws, so retries are deterministic."""

    seed: int
    shards: int
    vocabulary: int
    number: int = 0
    contexts: PitmanYorParams = PitmanYorParams()
    parent: PitmanYorParams = PitmanYorParams()
    parent_customers: int = 0
    # The parent's new-table weight times the uniform base probability of a word.
    parent_weight: float = 1.0

    def after(self, prev_state: _SamplerState, learning: bool) -> _SweepContext:
        """Sample the global variables shared by all shards and return the next sweep's context."""
        rng = self._random(self.shards)
        context_params = self.contexts
        parent_params = self.parent
        if learning:
            log_likelihoods = union_by_name(
                df.select("evidence")
                for df in (prev_state.reports, prev_state.seatings)
            )
            context_params = PitmanYorParams.draw(
                _sum_arrays(log_likelihoods, "evidence"), rng
            )
            restaurant_term = restaurant_log_likelihood(
                np.array([prev_state.customers]), np.array([prev_state.tables])
            )
            parent_params = PitmanYorParams.draw(
                restaurant_term + _sum_arrays(prev_state.seatings, "parent_evidence"),
                rng,
            )
        return replace(
            self,
            number=self.number + 1,
            contexts=context_params,
            parent=parent_params,
            parent_customers=prev_state.customers,
            parent_weight=parent_params.draw_openness(prev_state.tables, rng)
            / (self.vocabulary + 1),
        )

    def run(
        self,
        repeated_pairs: DataFrame,
        words: DataFrame,
        prev_state: _SamplerState | None,
        stack: ExitStack,
    ) -> _SamplerState:
        sweep_stack = stack.enter_context(ExitStack())
        if prev_state is None:
            pair_stats = repeated_pairs.mapInArrow(
                self._seat_first, _SWEEP_STATS_SCHEMA
            )
        else:
            prev_seatings = prev_state.seatings.select("shard", "seating", "routes")
            word_params = prev_seatings.mapInArrow(self._offer, MESSAGE_SCHEMA)
            pair_stats = deliver(
                word_params, repeated_pairs, self._reseat_dishes, _SWEEP_STATS_SCHEMA
            )
        pair_stats = _materialize_scoped(pair_stats, sweep_stack)
        partial_counts = _emit_word_counts(pair_stats, self.shards)
        seatings = _materialize_scoped(
            deliver(partial_counts, words, self._reseat_parent, _SEATINGS_SCHEMA),
            sweep_stack,
        )
        return _SamplerState(
            pair_stats,
            seatings,
            *_sum_columns(seatings, "sent", "parent_tables"),
            sweep_stack,
        )

    def unseen_chance(self, state: _SamplerState) -> float:
        backoff_weight = self.parent.strength + self.parent.discount * state.tables
        return (
            backoff_weight
            / (self.parent.strength + state.customers)
            / (self.vocabulary + 1)
        )

    def _offer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample and emit each word's new-table weight as a context and its parent probability.

        That probability is the mass of the word's tables plus its share of the unallocated mass.
        The latter is sampled from a gamma distribution with matching mean and variance.
        """
        discount = self.parent.discount
        for shard, row in iter_shard_rows(batches):
            rng = self._random(shard, 0)
            routes = decode_binary_column(row, "routes", _ROUTE_DTYPE)
            word_idx, inverse = _unique_with_inverse(routes["word"])
            seating = decode_binary_column(row, "seating", _SEATING_DTYPE).take(
                word_idx
            )
            new_table_weights = self.contexts.draw_openness(seating["tables"], rng)
            mass = rng.gamma(seating["sent"] - discount * seating["parent_tables"])
            mass += rng.gamma(
                self.parent_weight / (1 - discount), 1 - discount, len(mass)
            )
            parent_probs = mass / (self.parent.strength + self.parent_customers)
            word_params = to_records(
                _WORD_PARAMS_DTYPE, new_table_weights, parent_probs
            ).take(inverse)
            yield from pack_messages(
                word_params, routes["shard"].astype(np.int64), shard
            ).to_batches()

    def _seat_first(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, row in iter_shard_rows(batches):
            tables = self.contexts.first_tables(
                decode_binary_column(row, "dishes", _DISH_DTYPE)["customers"]
            )
            yield from _report(shard, row, tables).to_batches()

    def _reseat_dishes(
        self, shard: int, parcels: pa.Table, shard_rows: pa.Table
    ) -> pa.Table:
        word_params, _ = unpack_messages(parcels, _WORD_PARAMS_DTYPE)
        pairs = decode_binary_column(shard_rows, "dishes", _DISH_DTYPE)
        weights = word_params["openness"].astype(float)[pairs["context"]]
        weights *= np.maximum(word_params["chance"], np.finfo(MASS_DTYPE).tiny)[
            pairs["word"]
        ]
        tables = self.contexts.draw_tables(
            pairs["customers"], weights, self._random(shard, 1)
        )
        return _report(shard, shard_rows, tables)

    def _reseat_parent(
        self, shard: int, parcels: pa.Table, shard_rows: pa.Table
    ) -> pa.Table:
        partial_counts, senders = unpack_messages(parcels, _WORD_COUNTS_DTYPE)
        words = decode_binary_column(shard_rows, "words", _WORD_COUNTS_DTYPE)
        word_idx = find(words["key"], partial_counts["key"])
        tables, parent_customers = (
            words[field] + _sum_by(word_idx, partial_counts[field], len(words))
            for field in ("tables", "sent")
        )
        weights = np.full(len(words), self.parent_weight)
        parent_tables = self.parent.draw_tables(
            parent_customers, weights, self._random(shard, 2)
        )
        return build_shard_row(
            shard,
            seating=to_records(_SEATING_DTYPE, tables, parent_customers, parent_tables),
            routes=to_records(_ROUTE_DTYPE, senders, word_idx),
            sent=parent_customers.sum(),
            parent_tables=parent_tables.sum(),
            evidence=restaurant_log_likelihood(words["count"], tables).tolist(),
            parent_evidence=dish_log_likelihood(
                parent_customers, parent_tables
            ).tolist(),
        )

    def _random(self, *seed_parts: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.number, *seed_parts])


def _report(
    shard: int, shard_rows: pa.Table | pa.RecordBatch, tables: np.ndarray
) -> pa.Table:
    pairs = decode_binary_column(shard_rows, "dishes", _DISH_DTYPE)
    keys = decode_binary_column(shard_rows, "dish_words", WORD_KEY_DTYPE)
    sums = (_sum_by(pairs[field], tables, len(keys)) for field in ("context", "word"))
    return build_shard_row(
        shard,
        tables=tables,
        tallies=to_records(_WORD_COUNTS_DTYPE, keys, 0, *sums),
        evidence=dish_log_likelihood(pairs["customers"], tables).tolist(),
    )


def _build_model(
    summary: ModelSummary,
    singletons: DataFrame,
    repeated_pairs: DataFrame,
    words: DataFrame,
    states: Sequence[_SamplerState],
) -> LanguageModel:
    discount = summary.contexts.discount
    parent_params = summary.parent
    parent_customers = np.array([[state.customers] for state in states])

    def build_pair_entries(
        shard: int, pair_stats: pa.Table, shard_rows: pa.Table
    ) -> pa.Table:
        pairs = decode_binary_column(shard_rows, "dishes", _DISH_DTYPE)
        keys = decode_binary_column(shard_rows, "dish_words", WORD_KEY_DTYPE)
        mean_tables = (
            decode_binary_column(pair_stats, "tables", _COUNT_DTYPE)
            .reshape(len(parent_customers), -1)
            .mean(axis=0)
        )
        return build_shard_row(
            shard,
            keys=to_pair_keys(hash_pairs(keys[pairs["context"]], keys[pairs["word"]])),
            entries=(pairs["customers"] - discount * mean_tables).astype(MASS_DTYPE),
        )

    def build_word_entries(
        shard: int, seatings: pa.Table, shard_rows: pa.Table
    ) -> pa.Table:
        words = decode_binary_column(shard_rows, "words", _WORD_COUNTS_DTYPE)
        seating = decode_binary_column(
            seatings.sort_by("sample"), "seating", _SEATING_DTYPE
        ).reshape(-1, len(words))
        mass = seating["sent"] - parent_params.discount * seating["parent_tables"]
        parent_probs = (
            mass / (parent_params.strength + parent_customers)
        ).T + summary.unseen
        entries = to_records(
            summary.word_entry, words["count"], seating["tables"].T, parent_probs
        )
        return build_shard_row(shard, keys=words["key"], entries=entries)

    pair_stats = union_by_name(
        state.reports.select("shard", "tables") for state in states
    )
    seatings = union_by_name(
        state.seatings.selectExpr("shard", "seating", f"{sample_idx} AS sample")
        for sample_idx, state in enumerate(states)
    )
    repeated_entries = materialize(
        deliver(pair_stats, repeated_pairs, build_pair_entries, _ENTRIES_SCHEMA)
    )
    return LanguageModel(
        summary,
        words=materialize(
            deliver(seatings, words, build_word_entries, _ENTRIES_SCHEMA)
        ),
        pairs=union_by_name([repeated_entries, singletons]),
    )


def _materialize_scoped(df: DataFrame, stack: ExitStack) -> DataFrame:
    """Materialize ``df`` in temporary storage that is cleaned up when ``stack`` closes."""
    return stack.enter_context(materialized_briefly(df.sparkSession, df))


def _sum_columns(df: DataFrame, *columns: str) -> tuple[int, ...]:
    return tuple(
        df.selectExpr(*(f"coalesce(sum({name}), 0)" for name in columns)).first()
    )


def _sum_arrays(df: DataFrame, column: str) -> np.ndarray:
    sums = df.selectExpr(f"posexplode({column})").groupBy("pos").sum("col")
    return np.array([total for _, total in sorted(sums.collect())])


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(_COUNT_DTYPE)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    return np.unique(values, return_inverse=True)
