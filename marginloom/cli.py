"""Retail profitability on Spark.

Exits with 0 on success, 1 on failed checks, and 2 on missing or invalid input.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marginloom.catalog import QUERIES, run_query, describe_queries
from marginloom.jobs import (
    build,
    dashboard,
    deliveries,
    golden,
    late_returns,
    load,
    snapshot,
)
from marginloom.jobs.cost_history import CostHistory
from marginloom.jobs.refresh import STAGES, Refresh
from marginloom.measures.requests import MEASURES, evaluate_measures
from marginloom.measures.slicing import ATTRIBUTES
from marginloom.plans.report import Report
from marginloom.plans.store import MartStore, Revision
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import PolicyError
from marginloom.quality import findings, reconcile, suites
from marginloom.quality.outcome import ChecksFailed, Outcome
from marginloom.session import FISCAL_YEAR, POLICY_FILE, open_session, overriding
from marginloom.sources.delimited import ExportError
from marginloom.sources.files import Files
from marginloom.sources.inputs import InputFolder, SchemaError, get_schema_ddl
from marginloom.sources.scratch import release_scratch
from marginloom.streaming.live import read_export_stream
from marginloom.streaming.margins import LiveDailyContribution, live_channel_margin
from marginloom.streaming.orders import live_first_orders, live_purchases
from marginloom.streaming.returns import LiveReturnMatches
from marginloom.warehouse.staging import stage

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100
_STREAMING_TABLES = (
    "purchases",
    "first-orders",
    "return-matches",
    "daily-margin",
    "channel-margin",
)

_ARGUMENTS = {
    "exports": {"help": "folder of CSV exports"},
    "raw": {"help": "the raw layer, or any folder of <table>.parquet inputs"},
    "marts": {"help": "folder of the stored marts"},
    "tables": {
        "help": "stored marts, the raw layer, or any folder of <table>.parquet inputs"
    },
    "delivery": {
        "help": "a loaded delivery, or a folder of <export>.parquet with new rows"
    },
    "measures": {
        "nargs": "+",
        "choices": MEASURES,
        "metavar": "measure",
        "help": "%(choices)s",
    },
    "folder": {"help": "the target of a refresh, a build, a merge or a stream"},
    "target": {"help": "where to write"},
    "batch": {"help": "Parquet file or folder with the new rows"},
    "inbox": {"help": "folder with one subfolder of arriving Parquet files per export"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "statement": {"help": "a query that names marts as tables"},
    "table": {"choices": _STREAMING_TABLES},
    "--by": {
        "nargs": "+",
        "choices": ATTRIBUTES,
        "metavar": "attribute",
        "help": "%(choices)s",
    },
    "--where": {
        "nargs": "+",
        "action": "append",
        "metavar": ("attribute", "value"),
        "help": "keep rows with one of these values, 'null' for none; repeatable",
    },
    "--id": {
        "help": "what tells this delivery from others; by default its folder's name"
    },
    "--strict": {
        "action": "store_true",
        "help": "stop whatever depends on a failed check",
    },
    "--resume": {"action": "store_true", "help": "skip the stages that have finished"},
    "--stage": {
        "action": "append",
        "choices": STAGES,
        "help": "run only this stage; repeatable",
    },
    "--suite": {"choices": suites.SUITES, "help": "run only this suite"},
    "--books": {"help": "trusted tables to take the control figures from"},
    "--at-rest": {
        "help": "raw layer with the tables that the margins read beside their stream"
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
    "--policy": {"help": "TOML file that overrides business parameters"},
    "--year": {"type": int, "help": "the fiscal year to report on"},
    "--master": {"help": "Spark master, when not started through spark-submit"},
}


class Commands:
    """One method per command. Failed checks raise ``ChecksFailed`` after the report is shown."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    def refresh(self) -> None:
        """Run the full pipeline, from CSV exports to tested marts and reports."""
        args = self.args
        job = Refresh(self.spark, args.exports, args.target, strict=args.strict)
        stages = args.stage or STAGES
        _show(job.resume(stages) if args.resume else job.run(stages))
        finished = job.finished()
        if failed_stages := [
            name for name in stages if finished[name]["failed_checks"]
        ]:
            raise ChecksFailed(f"checks failed in {', '.join(failed_stages)}")

    def load(self) -> None:
        """Load CSV exports into the raw layer and audit the row counts."""
        args = self.args
        _report_outcome(
            load.load_exports(self.spark, args.exports, args.target, args.strict)
        )

    def build(self) -> None:
        """Build, store and test the marts."""
        _report_outcome(
            build.build_warehouse(self._raw(), self._store(), strict=self.args.strict)
        )

    def test(self) -> None:
        """Run data quality checks on the stored marts and their raw layer."""
        checks = (
            suites.SUITES[self.args.suite] if self.args.suite else suites.ALL_CHECKS
        )
        store = self._store()
        _report_outcome(
            suites.run_checks(store.open(inputs=self._raw()), checks, store)
        )

    def validate(self) -> None:
        """Check that the marts still support the published findings."""
        _report_outcome(findings.validate_findings(self._report(), self._store()))

    def reconcile(self) -> None:
        """Reconcile the marts against independently computed control totals."""
        store = self._store()
        reference = self._warehouse(self.args.books) if self.args.books else None
        _report_outcome(
            reconcile.reconcile_marts(store.open(inputs=self._raw()), store, reference)
        )

    def golden(self) -> None:
        """Write the golden values for validating a BI model as Markdown."""
        _report_outcome(golden.export_golden_values(self._report(), self.args.target))

    def dashboard(self) -> None:
        """Write the profitability report as JSON."""
        dashboard.export_dashboard_report(self._report(), self.args.target)

    def snapshot(self) -> None:
        """Write the cleaned tables as Parquet and CSV."""
        _report_outcome(
            snapshot.export_snapshot(self._warehouse(self.args.raw), self.args.target)
        )

    def merge_costs(self) -> None:
        """Merge supplier cost notices into the cost history stored with the marts."""
        history = CostHistory(self.spark, self.args.marts)
        if not history.periods.exists():
            history.start(self._store().table("dim_product").read())
        history.merge(self._batch("cost_notices"))

    def merge_returns(self) -> None:
        """Merge late returns into the marts, and add the restated months to `restatements`."""
        staged_returns = stage(self._batch("raw_returns"), "raw_returns")
        self._deliver(late_returns.merge_late_returns(self._store(), staged_returns))

    def merge_delivery(self) -> None:
        """Incrementally merge new export rows into the marts. The first delivery builds them."""
        path = self.args.delivery.rstrip("/")
        delivery_id = self.args.id or path.rpartition("/")[2]
        inputs = InputFolder.at(self.spark, path)
        _show(deliveries.merge_delivery(self._store(), delivery_id, inputs))

    def stream(self) -> None:
        """Update a streaming table from newly arrived files."""
        args = self.args

        def read_stream(export: str) -> DataFrame:
            return read_export_stream(self.spark, f"{args.inbox}/{export}", export)

        def open_static_warehouse() -> Warehouse:
            if not args.at_rest:
                raise SchemaError(f"{args.table} also needs the tables in --at-rest")
            return self._warehouse(args.at_rest)

        match args.table:
            case "purchases":
                job = live_purchases(read_stream("raw_orders"), args.target)
            case "first-orders":
                job = live_first_orders(read_stream("raw_orders"), args.target)
            case "return-matches":
                job = LiveReturnMatches(
                    read_stream("raw_order_lines"),
                    read_stream("raw_returns"),
                    args.target,
                )
            case "daily-margin":
                job = LiveDailyContribution(
                    read_stream("raw_order_lines"), open_static_warehouse, args.target
                )
            case _:
                order_lines = open_static_warehouse().fct_order_lines
                job = live_channel_margin(
                    read_stream("raw_ad_spend"), order_lines, args.target
                )
        job.start(args.every).awaitTermination()

    def query(self) -> None:
        """Run a built-in query. Analyses, measures and models also run on stored marts."""
        self._deliver(run_query(self.spark, self.args.name, self.args.tables))

    def measure(self) -> None:
        """Evaluate measures on the stored marts at any grain, with optional filters."""
        filters = {
            attribute: [None if value == "null" else value for value in values]
            for attribute, *values in self.args.where or ()
        }
        marts = self._store().open()
        self._deliver(
            evaluate_measures(marts, self.args.measures, self.args.by or (), filters)
        )

    def sql(self) -> None:
        """Run an ad hoc Spark SQL statement against the stored marts."""
        self._store().register_views()
        self._deliver(self.spark.sql(self.args.statement))

    def locate(self) -> None:
        """List the current Parquet paths of each table stored in a directory."""
        revision = Revision(MartStore(self.spark, self.args.folder))
        for name in Files(self.spark).names(self.args.folder):
            if paths := revision.table(name).folders():
                print(name, *paths)

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            _show(df)

    def _raw(self) -> InputFolder:
        return InputFolder.at(self.spark, self.args.raw)

    def _warehouse(self, path: str) -> Warehouse:
        return Warehouse(self.spark, InputFolder.at(self.spark, path))

    def _store(self) -> MartStore:
        return MartStore(self.spark, self.args.marts)

    def _report(self) -> Report:
        return Report(self._store().open())

    def _batch(self, table: str) -> DataFrame:
        return self.spark.read.schema(get_schema_ddl(table)).parquet(self.args.batch)


_USAGE: dict[Callable[[Commands], None], str] = {
    Commands.refresh: "exports target --stage --resume --strict",
    Commands.load: "exports target --strict",
    Commands.build: "raw marts --strict",
    Commands.test: "raw marts --suite",
    Commands.validate: "marts",
    Commands.reconcile: "raw marts --books",
    Commands.golden: "marts target",
    Commands.dashboard: "marts target",
    Commands.snapshot: "raw target",
    Commands.merge_costs: "batch marts",
    Commands.merge_returns: "batch marts --output",
    Commands.merge_delivery: "delivery marts --id",
    Commands.stream: "table inbox target --at-rest --every",
    Commands.query: "name tables --output",
    Commands.measure: "marts measures --by --where --output",
    Commands.sql: "statement marts --output",
    Commands.locate: "folder",
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments."""
    parser = ArgumentParser(prog="marginloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, usage in _USAGE.items():
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for argument in (*usage.split(), "--policy", "--year", "--master"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if command is Commands.query:
            subparser.formatter_class, subparser.epilog = (
                RawDescriptionHelpFormatter,
                describe_queries(),
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command and return its exit code."""
    overrides = {POLICY_FILE: args.policy, FISCAL_YEAR: args.year}
    try:
        with overriding(
            spark, {key: str(value) for key, value in overrides.items() if value}
        ):
            args.command(Commands(spark, args))
    except ChecksFailed as exc:
        log.error("%s", exc)
        return 1
    except (ExportError, SchemaError, PolicyError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 2
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command in its own Spark session."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marginloom").setLevel(logging.INFO)
    with open_session(args.master) as spark:
        try:
            return run(spark, args)
        finally:
            release_scratch()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _report_outcome(outcome: Outcome) -> None:
    _show(outcome.report)
    outcome.require_success()
