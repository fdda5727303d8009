"""Tests for SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marginloom.llm import queries
from marginloom.llm.bit_slices import find_pairs_within_radius
from marginloom.llm.components import find_connected_components
from marginloom.llm.simhash import SimHash
from marginloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import sample_dir


def compute_expected_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(
    fingerprints: Iterable[int], radius: int = 4
) -> dict[int, int]:
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {fingerprint: min(group) for fingerprint, group in groups.items()}


def compute_expected_groups(rows: list[dict]) -> Counter:
    fingerprints = [
        (row["doc_id"], compute_expected_fingerprint(row["text"])) for row in rows
    ]
    roots = find_component_roots(fingerprint for _, fingerprint in fingerprints)
    non_null_pairs = sorted(
        (pair for pair in fingerprints if pair[0] is not None), reverse=True
    )
    min_id_by_root = {
        roots[fingerprint]: doc_id for doc_id, fingerprint in non_null_pairs
    }
    return Counter(
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    )


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Flip a few bits of earlier fingerprints so many pairs fall at or just past a Hamming radius."""
    rng, fingerprints = Random(count), [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_bit_slices_find_exactly_the_pairs_within_radius_and_index_range(radius):
    fingerprints = generate_clustered_fingerprints(333)
    starts, ends = np.random.default_rng(radius).integers(0, 334, (2, 333))
    indices = np.arange(333)
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    expected = np.argwhere(
        within_radius & (indices >= starts[:, None]) & (indices < ends[:, None])
    )
    actual = np.hstack(
        [
            np.array(pairs)
            for pairs in find_pairs_within_radius(fingerprints, starts, ends, radius)
        ]
    )
    assert sorted(actual.T.tolist()) == expected.tolist()


@pytest.mark.parametrize("corpus_size", [1, 10**8, 10**11, 10**15])
def test_near_duplicate_fingerprints_share_a_bucket_at_any_corpus_size(corpus_size):
    masks = SimHash()._bucket_masks(corpus_size)
    rng = Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_skewed_buckets_preserve_connected_components(spark):
    values = generate_clustered_fingerprints(500).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    roots_df = find_connected_components(
        SimHash(tile_side=5).links(fingerprints_df)
    ).select("node", "root")
    expected = {
        node: root
        for node, root in find_component_roots(values).items()
        if node != root
    }
    assert sorted(roots_df.collect()) == sorted(expected.items())


def test_long_chains_and_stars_are_single_components(spark):
    chain = [(node + 1, node) for node in range(40)]
    star = [(999, leaf) for leaf in range(100, 200)]
    roots_df = find_connected_components(
        create_local_dataframe(spark, chain + star, "node bigint, neighbor bigint")
    )
    assert dict(roots_df.groupBy("root").count().collect()) == {0: 40, 100: 100}


def test_edge_case_groups_match_reference_implementation(spark):
    actual = (
        SimHash()
        .groups(add_conflicting_columns(documents(spark, make_edge_case_rows())))
        .collect()
    )
    unsigned = Counter(
        (doc_id, value % 2**64, min_doc_id) for doc_id, value, min_doc_id in actual
    )
    assert unsigned == compute_expected_groups(make_edge_case_rows())


def test_query_matches_brute_force_comparison(spark):
    actual = queries.near_duplicate_groups(spark, sample_dir("sf0.01")).collect()
    expected = compute_expected_groups(read_sample_rows())
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", min_doc_id) for doc_id, value, min_doc_id in expected
    )


def test_deduplicate_keeps_one_unchanged_row_per_group(spark):
    long_text = generate_text(7, 3000)
    rows = make_documents(
        [
            f"{long_text} the end",
            long_text.upper(),
            generate_text(8),
            None,
            "",
            long_text,
        ]
    )
    rows += [
        rows[2],
        {"doc_id": None, "text": long_text},
        *[{"doc_id": None, "text": generate_text(9)}] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduped_df = SimHash().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(deduped_df.select("doc_id", "text", "root").collect()) == Counter(
        (row["doc_id"], row["text"], "mine")
        for row in (rows[0], rows[2], rows[3], rows[-1])
    )
