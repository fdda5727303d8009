"""Corpus table readers, and helpers for passing input columns through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from marginloom.functions.expressions import named_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``.

    The result is false when ``doc_id`` is null.
    """
    return expr(f"crc32(CAST(doc_id AS string)) % {folds} <=> {fold}")


def nest_document(docs: DataFrame, **temp_columns: str) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid name collisions with ``temp_columns``."""
    return docs.select(struct("*").alias("document"), *named_columns(**temp_columns))


def unnest_document(rows: DataFrame, **results: str) -> DataFrame:
    """Reverse ``nest_document`` and add ``results``, replacing any columns with the same names."""
    fields = [
        name
        for name in rows.schema["document"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("document")[name].alias(name) for name in fields),
        *named_columns(**results),
    )
