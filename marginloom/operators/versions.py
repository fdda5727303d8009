"""Operators for versioned (SCD Type 2) rows, valid from ``valid_from`` to ``valid_to`` inclusive.

The data a task processes per key is bounded by the number of calendar days rather than the key's row
count, so neither a hot key nor a key with a very long history is processed entirely in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.functions.expressions import named_columns, partition_by

_SPAN_COLUMNS = ("span_key", "span_year", "span_start", "span_stop")


def build_validity_periods(changes: DataFrame, key: str) -> DataFrame:
    """Convert change records, one per key and ``valid_from``, into contiguous validity periods.

    Adds a 1-based ``version_no``, ``valid_to`` (null on a key's last period) and ``is_current``.
    """
    history_window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    return changes.selectExpr(
        "*",
        f"row_number() {history_window} AS version_no",
        f"date_sub(lead(valid_from) {history_window}, 1) AS valid_to",
    ).selectExpr("*", "valid_to IS NULL AS is_current")


@dataclass(frozen=True)
class VersionIndex:
    """Index of non-overlapping version spans for point-in-time joins.

    Overlaps are resolved by latest start date, then highest version ID. A superseded version applies
    again if it is still valid when the overriding one ends. This is done up front on the dimension
    side, so each row matches at most one span and needs no ranking, making the join usable on a stream.

    Spans are bucketed by year, so each row is compared with only one year of its key's history.
    """

    spans: DataFrame
    key: str
    years: range

    @classmethod
    def build(
        cls, versions: DataFrame, key: str, version_col: str, years: range
    ) -> VersionIndex:
        """Index ``versions``. Dates outside ``years`` still match, using the nearest year bucket."""
        spans = _resolve_overlaps(
            _split_by_year(versions, key, version_col, years), version_col
        )
        return cls(spans.drop("valid_from", "valid_to"), key, years)

    def attach(self, df: DataFrame, date_col: str, how: str = "inner") -> DataFrame:
        """Join each row to the version of its key that is effective on ``date_col``."""
        # The hash forces dedicated shuffles for this join, so Spark can split skewed partitions.
        join_condition = expr(
            f"""xxhash64({self.key}) = xxhash64(span_key) AND {self.key} = span_key
                AND {_year_bucket_expr(date_col, self.years)} = span_year
                AND {date_col} >= span_start AND {date_col} < span_stop"""
        )
        return df.join(self.spans, join_condition, how).drop(*_SPAN_COLUMNS)


def _year_bucket_expr(date_col: str, years: range) -> str:
    return f"least(greatest(year({date_col}), {years[0]}), {years[-1]})"


def _split_by_year(
    versions: DataFrame, key: str, version_col: str, years: range
) -> DataFrame:
    """Split versions into half-open spans at year boundaries, then deduplicate identical spans."""
    buckets = f"sequence({_year_bucket_expr('valid_from', years)}, {_year_bucket_expr('valid_to', years)})"
    year_start = f"IF(span_year > {years[0]}, make_date(span_year, 1, 1), NULL)"
    year_stop = f"IF(span_year < {years[-1]}, make_date(span_year + 1, 1, 1), NULL)"
    spans = (
        versions.withColumnRenamed(key, "span_key")
        .selectExpr(
            "*", f"explode(IF(valid_from <= valid_to, {buckets}, NULL)) AS span_year"
        )
        .selectExpr(
            "*",
            f"greatest(valid_from, {year_start}) AS span_start",
            f"least(date_add(valid_to, 1), {year_stop}) AS span_stop",
        )
    )
    return _dedupe_spans(spans, version_col)


def _resolve_overlaps(spans: DataFrame, version_col: str) -> DataFrame:
    """Split overlapping spans at each other's boundaries and keep the latest version per segment."""
    key_year_window = "OVER (PARTITION BY span_key, span_year)"
    segments = (
        spans.selectExpr(
            "*",
            f"""sort_array(array_union(collect_set(span_start) {key_year_window},
                                       collect_set(span_stop) {key_year_window})) AS days""",
        )
        .selectExpr(
            "* EXCEPT (days, span_start, span_stop)",
            "filter(days, day -> day >= span_start AND day <= span_stop) AS cuts",
        )
        .selectExpr("*", "explode(sequence(1, size(cuts) - 1)) AS cut")
        .selectExpr(
            "* EXCEPT (cuts, cut)",
            "cuts[cut - 1] AS span_start",
            "cuts[cut] AS span_stop",
        )
    )
    return _dedupe_spans(segments, version_col)


def _dedupe_spans(spans: DataFrame, version_col: str) -> DataFrame:
    """Keep the version with the latest start date per span, breaking ties by highest version ID.

    Spark also applies the top-1 filter before the shuffle, so each task emits one row per span.
    """
    latest_first = f"OVER ({partition_by(*_SPAN_COLUMNS)} ORDER BY valid_from DESC, {version_col} DESC)"
    ranked = spans.selectExpr("*", f"row_number() {latest_first} AS place")
    return ranked.filter("place = 1").drop("place")


def find_overlapping_pairs(
    versions: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Find all pairs of versions of the same key whose validity periods overlap.

    Returns the key and the structs ``a`` and ``b`` (``id``, ``valid_from``, ``valid_to``), with the
    lower ID in ``a``. In any overlapping pair one version starts within the other, so versions are
    joined on the start dates they cover, and the cost scales with the number of actual overlaps.
    """
    starting, covering = _index_by_start_day(versions, key, version_col)
    return (
        covering.join(starting, [key, "start_no"])
        .filter("earlier.valid_from < later.valid_from OR earlier.id < later.id")
        .filter("earlier.valid_from <= later.valid_to")
        .selectExpr(key, "least(earlier, later) AS a", "greatest(earlier, later) AS b")
    )


def _index_by_start_day(
    versions: DataFrame, key: str, version_col: str
) -> tuple[DataFrame, DataFrame]:
    """Index versions by the ordinal of their own start date, and of every start date they cover.

    The ordinals come from a running count of start dates, looked up at ``valid_from`` and ``valid_to``.
    """
    dated = versions.filter("valid_from IS NOT NULL AND valid_to IS NOT NULL")
    period = f"struct({version_col} AS id, valid_from, valid_to)"
    start_counts = (
        dated.selectExpr(key, "stack(2, valid_from, 1, valid_to, 0) AS (day, starts)")
        .groupBy(key, "day")
        .agg(*named_columns(starts="max(starts)"))
        .selectExpr(key, "day", f"sum(starts) OVER (PARTITION BY {key} ORDER BY day)")
    )
    indexed = dated.join(
        start_counts.toDF(key, "valid_from", "start_no"), [key, "valid_from"]
    )
    covering = (
        indexed.filter("valid_from <= valid_to")
        .join(start_counts.toDF(key, "valid_to", "last_no"), [key, "valid_to"])
        .selectExpr(
            key,
            f"{period} AS earlier",
            "explode(sequence(start_no, last_no)) AS start_no",
        )
    )
    return indexed.selectExpr(key, "start_no", f"{period} AS later"), covering


def find_coverage_gaps(versions: DataFrame, key: str) -> DataFrame:
    """Find the gaps between each key's versions, from ``gap_from`` to ``gap_to`` inclusive."""
    covered_until = f"""max(valid_to) OVER (PARTITION BY {key} ORDER BY valid_from
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        versions.filter("valid_from <= valid_to")
        .groupBy(key, "valid_from")
        .agg(*named_columns(valid_to="max(valid_to)"))
        .select(
            key,
            *named_columns(gap_from=f"{covered_until} + 1", gap_to="valid_from - 1"),
        )
        .filter("gap_from <= gap_to")
    )
