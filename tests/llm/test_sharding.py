"""Tests for lookup table balance and stability, and shard write/read round trips."""

from __future__ import annotations

import re
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from marginloom.llm import queries, sharding
from marginloom.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    add_conflicting_columns,
)
from tests.support import sample_dir


def test_assigns_slots_round_robin_in_preference_order(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, slots: iter(preferences[shard])
    )
    assert build_lookup_table([2, 0, 1], 7) == [1, 0, 1, 0, 2, 2, 0]
    assert build_lookup_table([0, 2], 7) == [0, 0, 0, 0, 2, 2, 2]


def test_table_is_balanced_and_adding_a_shard_remaps_few_slots():
    before = build_lookup_table(range(100))
    after = build_lookup_table(range(101))
    assert set(Counter(before).values()) == {655, 656}
    assert sum(old != new for old, new in zip(before, after)) < 0.02 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 49), (3, 1), (0, 7), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_query_matches_lookup_table_without_shuffles_or_python_udfs(spark):
    sharded_df = queries.sharded_documents(spark, sample_dir("sf0.01"))
    lookup_table = build_lookup_table(range(256))
    rows = sharded_df.select("doc_id", "shard").collect()
    assert len(rows) == 1000
    for doc_id, shard in rows:
        digest = xxh64_intdigest(struct.pack("<q", doc_id), 42)
        assert (
            shard
            == lookup_table[((digest + 2**63) % 2**64 - 2**63) % len(lookup_table)]
        )
    assert not re.search(r"\bExchange|Python|Arrow|RDD", get_executed_plan(sharded_df))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_written_to_one_shard(spark, tmp_path, rows):
    sharded_df = assign_shards(
        add_conflicting_columns(documents(spark, rows)), range(4), slots=401
    )
    manifest = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert sum(shard.documents for shard in manifest) == len(rows)
    stored_df = spark.read.schema(sharded_df.schema).parquet(str(tmp_path / "shards"))
    assert Counter(stored_df.collect()) == Counter(sharded_df.collect())
