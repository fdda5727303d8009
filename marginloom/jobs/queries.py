"""Entry points that run each job on a directory of input tables and return its report.

Each job writes under ``target``, which defaults to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.jobs import dashboard, snapshot
from marginloom.plans.report import Report
from marginloom.plans.store import STORED_TABLES, MartStore
from marginloom.plans.warehouse import Warehouse
from marginloom.sources.inputs import InputFolder
from marginloom.sources.scratch import scratch_path

_EXCLUDED_FROM_REPORT = {"fct_contribution_daily", "quarantine_returns"}


def export_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned tables as Parquet and CSV and return control totals read from each copy."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return snapshot.export_snapshot(
        warehouse, target or scratch_path(spark, "snapshot")
    ).report


def export_dashboard_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the marts, write their report to ``report.json`` and return its metrics."""
    store = MartStore.at(spark, target)
    tables = set(STORED_TABLES) - _EXCLUDED_FROM_REPORT
    report = Report(store.publish(Warehouse.from_folder(spark, data_dir), tables))
    return dashboard.export_dashboard_report(report, f"{store.path}/report.json").report
