"""Run a resumable pipeline of corpus stages and report how much data each stage retains."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.expressions import literal, named_columns
from marginloom.llm.documents import read_documents
from marginloom.operators.joins import union_by_name
from marginloom.sources.tables import editions, new_edition

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Run the stages in order, writing each result under ``output_dir``.

    Returns the results by stage name, plus the documents from ``data_dir`` as "input".

    With ``resume``, a stage is skipped if its last completed run read the current upstream output.
    Partially written and stale stages are rerun. Changes to the input files or to a stage's
    parameters are not detected, so run without ``resume`` after changing either.
    """
    docs = read_documents(spark, data_dir)
    input_path = data_dir
    results = {"input": docs}
    for name, stage in stages:
        latest_edition = next(editions(spark, f"{output_dir}/{name}"), None)
        if resume and latest_edition and latest_edition.notes["origin"] == input_path:
            path = latest_edition.path
        else:
            with new_edition(spark, f"{output_dir}/{name}", origin=input_path) as path:
                stage(spark, docs, data_dir).write.parquet(path)
        docs, input_path = spark.read.parquet(path), path
        results[name] = docs
    return results


def compute_stage_funnel(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``documents`` and ``text_bytes`` remaining per ``source`` after each ``stage``.

    Results without a text column, such as packed ids, and sources with no remaining rows are
    omitted. Null sources form their own group, null texts count as zero bytes, and duplicate rows
    are counted individually.
    """
    aggregates = named_columns(
        documents="count(*)", text_bytes="coalesce(sum(octet_length(text)), 0)"
    )
    return union_by_name(
        docs.groupBy("source")
        .agg(*aggregates)
        .selectExpr(f"{step} AS step", f"{literal(name)} AS stage", "*")
        for step, (name, docs) in enumerate(results.items())
        if "text" in docs.columns
    )
