"""Export the cleaned, typed tables as Parquet and CSV for downstream teams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginloom.functions.money import total_or_zero
from marginloom.operators.joins import union_by_name
from marginloom.plans.parallel import map_in_parallel
from marginloom.plans.warehouse import Warehouse
from marginloom.quality.outcome import Outcome
from marginloom.sources.delimited import read_csv, write_csv
from marginloom.sources.scratch import checkpoint
from marginloom.sources.tables import get_latest_version, new_edition, write_parquet

FILE_FORMATS = ("parquet", "csv")

# Snapshot tables, mapped to the column or expression summed for the control total.
_CONTROL_COLUMNS = {
    "enrich_order_lines": "line_gross_revenue",
    "conform_orders": "order_net_revenue",
    "stage_returns": "refund_amount",
    "dim_product": "unit_cost",
    "stage_customers": "length(last_name)",
    "fct_ad_spend": "spend",
    "dim_geography": "population_millions",
}


def export_snapshot(warehouse: Warehouse, target: str) -> Outcome:
    """Replace the snapshot at ``target``, then read each copy back to compute control totals.

    A table whose Parquet and CSV copies differ in any value counts as a failed check.
    """
    spark = warehouse.spark
    schemas = {name: warehouse[name].schema.jsonValue() for name in _CONTROL_COLUMNS}
    with new_edition(spark, target, schemas=schemas) as folder:
        # Write order lines last so they are built from the stored order headers and products.
        stored = map_in_parallel(
            spark,
            lambda name: _write_copies(warehouse.for_writing(name), f"{folder}/{name}"),
            [name for name in _CONTROL_COLUMNS if name != "enrich_order_lines"],
        )
        _write_copies(
            warehouse.using(**stored).enrich_order_lines, f"{folder}/enrich_order_lines"
        )

    def audit_copies(name: str) -> DataFrame:
        copies = {fmt: read_snapshot(spark, target, name, fmt) for fmt in FILE_FORMATS}
        return checkpoint(
            union_by_name(
                _compute_control_totals(name, fmt, df) for fmt, df in copies.items()
            )
        )

    totals = union_by_name(
        map_in_parallel(spark, audit_copies, _CONTROL_COLUMNS).values()
    )
    row_count, mismatch_count = totals.selectExpr(
        "sum(row_count)",
        "count(DISTINCT table_name, checksum) - count(DISTINCT table_name)",
    ).first()
    return Outcome(
        "export_snapshot", totals.drop("checksum"), row_count, mismatch_count
    )


def write_snapshot(tables: Mapping[str, DataFrame], target: str) -> None:
    """Replace the entire snapshot at ``target`` with ``tables``, written as Parquet and CSV."""
    spark = next(iter(tables.values())).sparkSession
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    with new_edition(spark, target, schemas=schemas) as folder:
        map_in_parallel(
            spark, lambda name: _write_copies(tables[name], f"{folder}/{name}"), tables
        )


def _write_copies(df: DataFrame, path: str) -> DataFrame:
    parquet_df = write_parquet(df, f"{path}.parquet")
    write_csv(parquet_df, f"{path}.csv")
    return parquet_df


def read_snapshot(
    spark: SparkSession, target: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from the latest completed snapshot, using the schema it was written with."""
    version = get_latest_version(spark, target)
    schema = StructType.fromJson(version.notes["schemas"][name])
    path = f"{version.path}/{name}.{file_format}"
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _compute_control_totals(name: str, file_format: str, df: DataFrame) -> DataFrame:
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in df.columns)
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"'{file_format}' AS file_format",
        "count(*) AS row_count",
        f"coalesce(sum({null_count_expr}), 0) AS null_cells",
        f"{total_or_zero(_CONTROL_COLUMNS[name])} AS control_total",
        "coalesce(sum(CAST(xxhash64(*) AS DECIMAL(20,0))), 0) AS checksum",
    )
