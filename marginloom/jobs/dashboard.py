"""Export the profitability report as a single JSON document for dashboards and other consumers.

The SKU list grows with the catalogue, so the document has one entry per line. This lets multiple
tasks write and read it in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import NumericType

from marginloom.functions.keys import composite_key
from marginloom.operators.joins import union_by_name
from marginloom.operators.ranking import ascending, add_row_number_single_partition
from marginloom.plans.report import Report
from marginloom.quality.outcome import Outcome
from marginloom.sources.files import Files
from marginloom.sources.scratch import checkpoint, scratch_path
from marginloom.sources.tables import create_local_dataframe

# Report sections in output order, mapped to the key columns that identify an entry.
SECTION_KEYS = {
    "headline_waterfall": (),
    "yearly_trend": ("cal_year",),
    "margin_bridge": ("driver",),
    "monthly_margin": ("year_month",),
    "sku_profitability": ("sku", "product_name", "category"),
    "worst_skus_vs_rest": ("segment",),
    "zone_gradient": ("shipping_zone",),
    "zone_discount_matrix": ("zone_band", "discount_band"),
    "deep_discount_segment": (),
    "channel_scorecard": ("channel",),
    "ltv_cac": ("channel",),
    "first_order_economics": ("channel",),
    "ltv_curves": ("channel", "months_since_first"),
    "category_margins": ("category",),
    "quality_disclosure": (),
    "recovery_scenarios": (),
}


def export_dashboard_report(report: Report, path: str) -> Outcome:
    """Overwrite ``path`` with the report and return the metrics read back from the file."""
    spark = report.marts.spark
    report.compute(*SECTION_KEYS)
    sections = {name: report[name] for name in SECTION_KEYS}
    entry_lines = (_build_entry_lines(name, df) for name, df in sections.items())
    lines = checkpoint(
        union_by_name([_build_wrapper_lines(spark, report.year), *entry_lines])
    )
    parts_dir = scratch_path(spark, "report")
    lines.orderBy("section_no", "sort_order").select("line").write.text(parts_dir)
    Files(spark).concatenate(parts_dir, path)
    metrics = checkpoint(_read_metrics(spark, path, sections))
    return Outcome("export_dashboard_report", metrics, metrics.count())


def _build_wrapper_lines(spark: SparkSession, year: int) -> DataFrame:
    """Build the JSON fragments that open each section and close the document."""
    header = f'{{"fiscal_year": {year}, "written_on": "{date.today()}"'
    fragments = [
        f'{"]" if n else header},\n"{name}": [' for n, name in enumerate(SECTION_KEYS)
    ]
    rows = [(section_no, 0, text) for section_no, text in enumerate([*fragments, "]}"])]
    return create_local_dataframe(
        spark, rows, "section_no int, sort_order bigint, line string"
    )


def _build_entry_lines(name: str, df: DataFrame) -> DataFrame:
    json_expr = (
        f"to_json(struct({', '.join(df.columns)}), map('ignoreNullFields', 'false'))"
    )
    if "sort_order" not in df.columns:
        # The section is small and already computed, so one task can read it without a shuffle.
        df = add_row_number_single_partition(
            df.coalesce(1), ascending(*(SECTION_KEYS[name] or df.columns[:1]))
        )
    return df.selectExpr(
        f"{list(SECTION_KEYS).index(name)} AS section_no",
        "sort_order",
        f"concat(IF(sort_order = 1, '  ', ' ,'), {json_expr}) AS line",
    )


def _read_metrics(
    spark: SparkSession, path: str, sections: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per section, entry and numeric field, inferring sections from field names."""

    def get_layout(name: str, df: DataFrame) -> tuple:
        keys = list(SECTION_KEYS[name])
        numeric = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        return (
            name,
            df.columns,
            keys,
            [column for column in numeric if column not in keys],
        )

    layouts = create_local_dataframe(
        spark,
        [get_layout(name, df) for name, df in sections.items()],
        "section_name string, fields array<string>, keys array<string>, figures array<string>",
    )
    return (
        spark.read.text(path)
        .filter("startswith(value, ' ')")
        .selectExpr("from_json(substr(value, 3), 'map<string,string>') AS entry")
        .join(broadcast(layouts), expr("map_keys(entry) = fields"))
        .selectExpr("*", "explode(figures) AS field_name")
        .selectExpr(
            "section_name",
            f"{composite_key('transform(keys, key -> entry[key])')} AS entry_key",
            "field_name",
            "double(entry[field_name]) AS field_value",
        )
    )
