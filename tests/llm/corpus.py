"""Helpers for building small test corpora. All prose, junk and edge-case texts here are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_dir

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two WORDS\n",
    "ÉCOLE İstanbul ẞ \U0001f9e5 a b c d \x00 \x1f",
    "a b c a b c\n\na b c\r\n a b c\na b c a b c",
    "1234 ... !!",
]
_SYLLABLES = "ta ren mo sil da ver on ick ul bra"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """document words body lines ink counts units kmers ring verdict kept failed_rules score
    predicted n_words signature fingerprint identity root component_id slot shard key_hash draw
    tokens weight epoch place stop source_key mix_order digest directory passages license serial
    size sort_order sequence_id offset label has_letter i""".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def generate_text(seed: int, num_words: int = 120, syllables: str = _SYLLABLES) -> str:
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables.split(), k=rng.randint(2, 3)))

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]
        for _ in range(num_words)
    )


def make_documents(texts: Iterable[str | None], **columns: object) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows covering edge-case texts, a very long text, a duplicate row and null IDs."""
    rows = make_documents(
        [*EDGE_CASE_TEXTS, generate_text(1), generate_text(2, 30_000)],
        lang="en",
        source="web",
    )
    return [
        *rows,
        rows[-2],
        {"doc_id": None, "text": generate_text(3)},
        {"doc_id": None, "text": None},
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def read_sample_rows(table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir('sf0.01')}/{table}.parquet").to_pylist()


def write_corpus(
    output_dir: Path, rows: list[dict], quality_labels: dict[int, int | None]
) -> str:
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), output_dir / "documents.parquet")
    pq.write_table(
        pa.table(
            [list(quality_labels), list(quality_labels.values())], schema=label_schema
        ),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
