"""Tests for relational operators against brute-force Python reference implementations."""

from __future__ import annotations

import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from marginloom.operators import versions as versions_module
from marginloom.operators.dedupe import dedupe_by_max, dedupe_by_min
from marginloom.operators.grains import (
    count_distinct_at_grains,
    build_cube_grains,
    sum_at_grains,
)
from marginloom.operators.joins import merge_aggregates, lookup
from marginloom.operators.median import median_ratio
from marginloom.operators.ranking import ascending, add_row_number_distributed, top_n
from marginloom.operators.regression import fit_least_squares
from marginloom.operators.versions import (
    VersionIndex,
    find_overlapping_pairs,
    find_coverage_gaps,
)
from marginloom.session import overriding
from marginloom.sources.tables import create_local_dataframe
from tests.support import collect_by_key

DAYS = [date(2022, 10, 1) + timedelta(n) for n in range(900)]
VERSION_SCHEMA = "sku string, valid_from date, id string, valid_to date"


@pytest.fixture(scope="module")
def versions() -> list[tuple]:
    """Return nested, adjacent, inverted, undated and open-ended versions, a third on one hot SKU."""
    rng, rows = Random(5), []
    for i in range(150):
        start = rng.choice([*DAYS[::23], date(2023, 12, 31), date(2024, 1, 1)])
        end = start + timedelta(rng.choice([-30, 0, 22, 23, 70, 400]))
        sku = rng.choice(["hot", f"s{rng.randrange(25)}", f"s{rng.randrange(25)}"])
        rows.append((sku, start, f"v{i}", date.max if i % 17 == 0 else end))
    return [*rows, ("hot", None, "undated", date.max)]


def test_dedupe_preserves_entire_row_including_nulls(spark):
    rows = [
        ("a", 2, "late"),
        ("a", 1, None),
        ("a", 1, None),
        (None, 5, "x"),
        (None, 4, "y"),
    ]
    df = create_local_dataframe(spark, rows, "key string, rank int, note string")
    min_rank_rows = dedupe_by_min(df, ["key"], "rank", copies="count(*)").collect()
    assert set(min_rank_rows) == {("a", 1, None, 3), (None, 4, "y", 2)}
    assert set(dedupe_by_max(df, ["key"], "rank").collect()) == {
        ("a", 2, "late"),
        (None, 5, "x"),
    }


def test_merge_aggregates_matches_null_keys_and_lookup_does_not(spark):
    left_df = create_local_dataframe(spark, [("a", 1), (None, 2)], "key string, x int")
    right_df = create_local_dataframe(spark, [("b", 3), (None, 4)], "key string, y int")
    merged_df = merge_aggregates(left_df, right_df, on=["key"])
    assert set(merged_df.collect()) == {("a", 1, None), ("b", None, 3), (None, 2, 4)}
    assert set(lookup(left_df, right_df, "key").collect()) == {
        ("a", 1, None),
        (None, 2, None),
    }


def test_merge_aggregates_without_keys_always_returns_one_row(spark):
    empty_df = create_local_dataframe(spark, [], "x int")
    assert merge_aggregates(empty_df, empty_df.toDF("y")).collect() == [(None, None)]


def test_median_ratio_returns_exact_fraction(spark):
    rng = Random(7)
    cents = [
        (
            f"g{size}",
            rng.randint(-500, 9000),
            rng.choice([300, 700, rng.randint(1, 20000)]),
        )
        for size in (1, 2, 3, 4, 51, 400)
        for _ in range(size)
    ]
    cents += [("one slice", 10**6 + n, 3 * 10**6) for n in range(6)]
    cents += [("copies", 1, 3)] * 50 + [("copies", 4, 6)] * 50
    groups = defaultdict(list)
    for group, cost, price in cents:
        groups[group].append(Fraction(cost, price))
    rows = [
        (group, Decimal(cost) / 100, Decimal(price) / 100)
        for group, cost, price in cents
    ]
    one = Decimal(1)
    rows += [
        ("g2", None, one),
        ("g2", one, 0 * one),
        ("g3", one, -one),
        (None, one, one),
    ]
    df = create_local_dataframe(
        spark, rows, "kind string, cost decimal(10,2), price decimal(10,2)"
    )
    medians = median_ratio(df, "kind", "cost", "price").collect()
    assert {group: Fraction(n) / Fraction(d) for group, n, d in medians} == {
        group: statistics.median(ratios) for group, ratios in groups.items()
    }


def test_point_in_time_join_selects_latest_valid_version(spark, versions):
    probes = [
        (sku, day) for sku in {row[0] for row in versions} for day in [*DAYS, date.max]
    ]
    expected = set()
    for sku, day in probes:
        valid_versions = [
            v for v in versions if v[0] == sku and v[1] and v[1] <= day <= v[3]
        ]
        if valid_versions:
            expected.add((sku, day, max(valid_versions)[2]))
    index = VersionIndex.build(
        create_local_dataframe(spark, versions, VERSION_SCHEMA),
        "sku",
        "id",
        range(2023, 2025),
    )
    probe_df = create_local_dataframe(
        spark, [*probes, ("hot", None), (None, DAYS[0])], "sku string, day date"
    )
    assert sorted(index.attach(probe_df, "day").collect()) == sorted(expected)


def test_all_overlapping_pairs_are_found_once(spark, versions):
    dated_versions = sorted((v for v in versions if v[1]), key=lambda v: v[2])
    expected = [
        (a[2], b[2])
        for a, b in combinations(dated_versions, 2)
        if a[0] == b[0] and a[1] <= b[3] and b[1] <= a[3]
    ]
    pairs_df = find_overlapping_pairs(
        create_local_dataframe(spark, versions, VERSION_SCHEMA), "sku", "id"
    )
    assert sorted(pairs_df.select("a.id", "b.id").collect()) == expected


def test_long_history_without_overlaps_produces_no_candidate_pairs(spark):
    history_df = spark.range(20_000).selectExpr(
        "'hot' AS sku",
        "id",
        "DATE'1970-01-01' + int(id) AS valid_from",
        "valid_from AS valid_to",
    )
    starting_df, covering_df = versions_module._index_by_start_day(
        history_df, "sku", "id"
    )
    assert (
        covering_df.join(starting_df, ["sku", "start_no"])
        .filter("earlier != later")
        .isEmpty()
    )
    assert find_overlapping_pairs(history_df, "sku", "id").isEmpty()


def test_coverage_gaps_match_uncovered_days_between_versions(spark, versions):
    valid_versions = [v for v in versions if v[1] and v[1] <= v[3]]
    expected = set()
    for sku in {v[0] for v in valid_versions}:
        sku_versions = [v for v in valid_versions if v[0] == sku]
        candidate_days = (
            day for day in DAYS if min(sku_versions)[1] < day < max(sku_versions)[1]
        )
        expected |= {
            (sku, day)
            for day in candidate_days
            if not any(v[1] <= day <= v[3] for v in sku_versions)
        }
    gaps_df = find_coverage_gaps(
        create_local_dataframe(spark, versions, VERSION_SCHEMA), "sku"
    )
    gap_days_df = gaps_df.selectExpr("sku", "explode(sequence(gap_from, gap_to))")
    assert expected and sorted(gap_days_df.collect()) == sorted(expected)


@pytest.mark.parametrize("fixed", [(), ("home",)])
def test_multi_grain_aggregates_match_separate_group_bys(spark, fixed):
    rng = Random(9)
    person_ids = [rng.choice([0, rng.randrange(40), None]) for _ in range(300)]
    rows = [
        (p, None if p is None else p % 3 or None, rng.choice("xyz")) for p in person_ids
    ]
    df = create_local_dataframe(spark, rows, "person int, home int, shop string")
    grains = build_cube_grains("home", "shop")
    groups = defaultdict(list)
    for label, columns in grains.items():
        for person, home, shop in rows:
            key = (
                label,
                home if "home" in columns else None,
                shop if "shop" in columns else None,
            )
            groups[key].append(person)
    visits = sum_at_grains(df, grains, visits="count(*)").collect()
    visitors = count_distinct_at_grains(
        df, grains, "person", "visitors", fixed
    ).collect()
    assert {row[:3]: row[3] for row in visits} == {k: len(v) for k, v in groups.items()}
    assert {row[:3]: row[3] for row in visitors} == {
        key: len(set(group) - {None}) for key, group in groups.items()
    }


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = Random(11)
    rows = [(rng.choice([None, 0, rng.randrange(1000)]), n) for n in range(2000)]
    df = create_local_dataframe(spark, rows, "score int, id int")
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_number_distributed(df, ascending("score", "id"))
    assert numbered_df.orderBy("sort_order").collect() == expected
    assert top_n(df, ascending("score", "id"), 3).collect() == expected[:3]


def test_least_squares_matches_numpy_and_detects_collinearity(spark):
    rng = np.random.default_rng(13)
    x, z = rng.uniform(0, 50, (2, 80)).round(2)
    y = (3 + 0.5 * x - 2 * z + rng.normal(size=80)).round(2)
    rows = [("free", *map(float, row)) for row in zip(x, z, y)]
    rows += [("tied", float(a), float(2 * a + 1), float(b)) for a, b in zip(x, y)]
    df = create_local_dataframe(
        spark, rows, "kind string, x double, z double, y double"
    )
    fits = collect_by_key(
        fit_least_squares(df, "kind", "y", {"a": "1", "b": "x", "c": "z"}), "kind"
    )
    design = np.column_stack([np.ones(80), x, z])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / 77)
    assert [fits["free"][name] for name in "abc"] == pytest.approx(coefficients)
    assert [fits["free"][f"{name}_std_error"] for name in "abc"] == pytest.approx(
        std_errors
    )
    assert fits["free"]["rmse"] == pytest.approx((rss / 80) ** 0.5)
    assert fits["free"]["is_unique"]
    assert (fits["tied"]["is_unique"], fits["tied"]["c"]) == (False, None)
