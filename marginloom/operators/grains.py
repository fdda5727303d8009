"""Aggregation at multiple grains, similar to SQL grouping sets.

``Grains`` maps each label to its grouping columns. Results include the label in the ``grain``
column, which distinguishes a rolled-up dimension from a group whose value is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import literal, map_lookup, named_columns

Grains = Mapping[str, Sequence[str]]

# Caps the array of cells (combinations of dimension values) collected for one entity.
_MAX_CELLS_PER_ENTITY = 64


def build_grains(*groupings: Sequence[str]) -> Grains:
    """Build grains labelled by their columns, using ``total`` for the empty grouping."""
    return {",".join(columns) or "total": tuple(columns) for columns in groupings}


def build_cube_grains(*dimensions: str) -> Grains:
    """Build one grain for each subset of the dimensions."""
    sizes = range(len(dimensions), -1, -1)
    return build_grains(
        *chain.from_iterable(combinations(dimensions, size) for size in sizes)
    )


def get_grain_dimensions(grains: Grains) -> list[str]:
    """Return the distinct grouping columns of all grains, in order of first use."""
    return list(dict.fromkeys(chain.from_iterable(grains.values())))


def expand_to_grains(rows: DataFrame, grains: Grains) -> DataFrame:
    """Explode each row into one row per grain, setting rolled-up dimensions to null.

    This multiplies the row count, so it is intended for pre-aggregated input.
    """
    dimensions = get_grain_dimensions(grains)

    def build_grain_struct(label: str) -> str:
        fields = (
            name if name in grains[label] else f"NULL AS {name}" for name in dimensions
        )
        return f"struct({', '.join([f'{literal(label)} AS grain', *fields])})"

    other_columns = (column for column in rows.columns if column not in dimensions)
    return rows.selectExpr(
        f"inline(array({', '.join(map(build_grain_struct, grains))}))", *other_columns
    )


def sum_at_grains(rows: DataFrame, grains: Grains, **aggregates: str) -> DataFrame:
    """Compute additive aggregates once at the finest grain, then roll them up to every grain."""
    dimensions = get_grain_dimensions(grains)
    pre_aggregated = rows.groupBy(*dimensions).agg(*named_columns(**aggregates))
    dtypes = dict(pre_aggregated.dtypes)
    return (
        expand_to_grains(pre_aggregated, grains)
        .groupBy("grain", *dimensions)
        .agg(
            *named_columns(
                **{name: f"CAST(sum({name}) AS {dtypes[name]})" for name in aggregates}
            )
        )
    )


def count_distinct_at_grains(
    rows: DataFrame,
    grains: Grains,
    entity: str,
    output_column: str,
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Compute exact distinct counts of non-null ``entity`` values at every grain.

    Entities with the same set of cells contribute equally to every count, so they are collapsed into
    one weighted representative. Its cells are co-located before expansion to the grains, so the
    expanded rows are deduplicated without a shuffle. ``fixed`` lists dimensions that are constant
    within an entity. Counts are additive across those, which reduces the expansion.
    """
    dimensions = get_grain_dimensions(grains)
    source_columns = {
        label: [column for column in dimensions if column in columns or column in fixed]
        for label, columns in grains.items()
    }
    source_labels = {
        label: ",".join(columns) for label, columns in source_columns.items()
    }
    # Also partition by dimensions common to all source grains, to spread entities with many cells.
    common_dims = [
        dim
        for dim in dimensions
        if all(dim in columns for columns in source_columns.values())
    ]
    non_null = rows.select(*named_columns(entity=entity), *dimensions).dropna(
        subset="entity"
    )
    cells = _pool_equivalent_entities(non_null, dimensions, common_dims).repartition(
        "entity", *common_dims
    )
    counts = (
        expand_to_grains(
            cells, {source_labels[label]: source_columns[label] for label in grains}
        )
        .distinct()
        .groupBy(*named_columns(source="grain"), *dimensions)
        .agg(*named_columns(entities="sum(stands_for)"))
    )
    return (
        expand_to_grains(counts, grains)
        .filter(f"source = {map_lookup('grain', source_labels)}")
        .groupBy("grain", *dimensions)
        .agg(*named_columns(**{output_column: "sum(entities)"}))
    )


def _pool_equivalent_entities(
    rows: DataFrame, dimensions: Sequence[str], common_dims: Sequence[str]
) -> DataFrame:
    """Return the cells of one representative ``entity`` per cell set, weighted by ``stands_for``.

    Entities that exceed the cell limit are not merged, and their cells stay in separate rows.
    """
    entity_keys = ["entity", *common_dims]
    cell = f"struct({', '.join(dimensions)})"
    exceeds_limit = f"count(*) OVER (PARTITION BY {', '.join(entity_keys)}) > {_MAX_CELLS_PER_ENTITY}"
    return (
        rows.distinct()
        .select("*", *named_columns(crowded=exceeds_limit))
        .groupBy(
            *entity_keys, "crowded", *named_columns(apart=f"IF(crowded, {cell}, NULL)")
        )
        .agg(*named_columns(cells=f"sort_array(collect_list({cell}))"))
        .groupBy("cells", *named_columns(apart="IF(crowded, entity, NULL)"))
        .agg(*named_columns(entity="min(entity)", stands_for="count(*)"))
        .selectExpr("entity", "stands_for", "explode(cells) AS cell")
        .select("entity", "stands_for", "cell.*")
    )
