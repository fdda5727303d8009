"""Registry of built-in queries by name. Each takes a session and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marginloom.analyses import queries as analyses
from marginloom.costing import queries as costing
from marginloom.jobs import queries as jobs
from marginloom.measures import queries as measures
from marginloom.models import queries as models
from marginloom.plans.store import MartStore
from marginloom.quality import queries as quality
from marginloom.sources.inputs import InputFolder, SchemaError
from marginloom.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (warehouse, costing, measures, analyses, quality, models, jobs)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

# Queries that can also run against stored marts.
MART_QUERIES = [
    name
    for name, query in QUERIES.items()
    if inspect.getmodule(query) in (measures, analyses, models)
    or name == "quality_disclosure"
    if name != "holdout_lift"
]


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a query on stored marts, a raw layer, or a directory of input tables."""
    if name not in MART_QUERIES and MartStore(spark, data_dir).exists():
        raise SchemaError(f"{name} reads input tables, and {data_dir} holds marts")
    return QUERIES[name](spark, InputFolder.at(spark, data_dir).path)


def describe_queries() -> str:
    """Format each query's name and docstring as help text."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
