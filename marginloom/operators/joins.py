"""Unions, skew-tolerant joins and Bloom filter helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from marginloom.functions.expressions import named_columns

# A Bloom filter has at most 65,536 blocks of eight 64-bit words: 4 MB, regardless of key count.
_BLOOM_BLOCK_BITS = 16
_BLOOM_WORDS = 8
# Stored false positives are valid only for the filter that produced them. If it changes, change this ID.
BLOOM_FILTER_ID = f"xxhash64/{_BLOOM_BLOCK_BITS}/{_BLOOM_WORDS}"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(*dfs: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames into one row per key, taking the maximum of each column.

    For aggregates with one row per key, this is equivalent to a null-safe full outer join of any
    number of DataFrames in a single shuffle.

    Without a key, it combines single-row totals and returns one row even if all inputs are empty.
    """
    unioned = union_by_name(dfs)
    value_columns = [column for column in unioned.columns if column not in on]
    return unioned.groupBy(*on).agg(
        *named_columns(**{column: f"max({column})" for column in value_columns})
    )


def lookup(
    rows: DataFrame, per_key: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a lookup table with one row per key.

    Adaptive query execution splits a skewed partition only when neither of the join's shuffles is
    shared. If ``per_key`` was just grouped by the key, or the result is grouped by it next, Spark
    reuses that shuffle and the hot key stays in one task. Using the key's hash as the first join key
    forces dedicated shuffles. The hash also sorts faster than IDs that share a long prefix.
    """
    select_exprs = ("*", f"xxhash64({on}) AS key_hash")
    joined = rows.selectExpr(*select_exprs).join(
        per_key.selectExpr(*select_exprs), ["key_hash", on], how
    )
    return joined.drop("key_hash")


def sorted_lookup(
    rows: DataFrame, per_key: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Like ``lookup``, but for very large tables: sorts more slowly and shuffles fewer bytes.

    The hash is not stored as a column because it would not compress. It is also the second join key,
    so the output is sorted by key and compresses well in the next shuffle or file.
    """
    join_condition = expr(
        f"{on} = lookup_key AND xxhash64({on}) = xxhash64(lookup_key)"
    )
    joined = rows.join(per_key.withColumnRenamed(on, "lookup_key"), join_condition, how)
    return joined.select(
        on, *(name for name in joined.columns if name not in (on, "lookup_key"))
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi", **key_exprs: str
) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, or anti-join with "left_anti".

    The join is null-safe. ``key_exprs`` supplies the expression for any key that is not a column of
    ``rows``. Skewed partitions can be split as in ``lookup``.
    """
    distinct_keys = keys.distinct().toDF(*(f"wanted_{name}" for name in keys.columns))
    left_keys = [key_exprs.get(name, name) for name in keys.columns]
    right_keys = distinct_keys.columns
    key_conditions = [
        f"{left} <=> {right}" for left, right in zip(left_keys, right_keys)
    ]
    hash_condition = (
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    )
    return rows.join(
        distinct_keys, expr(" AND ".join([hash_condition, *key_conditions])), how
    )


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join like ``filter_by_keys``, for ``keys`` that grow with the data and must not be broadcast.

    Only rows that pass a Bloom filter of the keys are shuffled. ``keys`` is read twice.
    """
    return filter_by_keys(split_by_bloom_filter(rows, keys)[0], keys.hint("merge"))


def not_among(
    rows: DataFrame, keys: DataFrame, misses: DataFrame | None = None
) -> DataFrame:
    """Anti-join ``rows`` to ``keys``, returning the complement of ``among``.

    Both inputs are read twice, or once if ``misses`` is the result of ``find_bloom_false_positives``.
    """
    _, non_matches = split_by_bloom_filter(rows, keys)
    return non_matches.unionByName(
        find_bloom_false_positives(rows, keys) if misses is None else misses
    )


def find_bloom_false_positives(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that pass the Bloom filter of ``keys`` but match no key."""
    candidates, _ = split_by_bloom_filter(rows, keys)
    return filter_by_keys(candidates, keys.hint("merge"), "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches of ``keys`` and definite non-matches, without shuffling them.

    Each key sets one bit in a fixed-size bitmap. Saturation only raises the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    block_index = f"shiftrightunsigned({key_hash}, {64 - _BLOOM_BLOCK_BITS})"
    word_index = f"int(pmod(shiftright({key_hash}, 6), {_BLOOM_WORDS}))"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    words = ", ".join(f"bit_or(IF(word = {i}, bit, 0))" for i in range(_BLOOM_WORDS))
    bloom = (
        keys.select(
            *named_columns(sieve_block=block_index, word=word_index, bit=bit_mask)
        )
        .groupBy("sieve_block")
        .agg(*named_columns(sieve_words=f"array({words})"))
    )
    probed = rows.join(broadcast(bloom), expr(f"{block_index} = sieve_block"), "left")
    may_match = expr(f"coalesce(sieve_words[{word_index}] & {bit_mask}, 0) != 0")
    return probed.filter(may_match).drop(*bloom.columns), probed.filter(
        ~may_match
    ).drop(*bloom.columns)
