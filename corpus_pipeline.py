"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input directory.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginloom.llm.documents import read_documents
from marginloom.llm.mixing import Mixture, mix_sources
from marginloom.llm.packing import assemble_sequences, pack_pieces
from marginloom.llm.quality_rules import QualityRules
from marginloom.llm.queries import fit_quality_classifier
from marginloom.llm.simhash import SimHash
from marginloom.llm.stages import compute_stage_funnel, run_stages
from marginloom.llm.tokenizing import tokenize_into_pieces, default_tokenizer
from marginloom.session import open_session
from marginloom.sources.scratch import materialize, release_scratch
from marginloom.sources.tables import new_edition

# Balance sources as evenly as possible without upsampling, which would reintroduce duplicates.
MIXTURE = Mixture(entropy=1.0, max_epochs=1.0, budget=0.8)


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labels in ``sf_dir``. Null text counts as empty."""
    return fit_quality_classifier(spark, sf_dir).keep(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or not prose."""
    return QualityRules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return SimHash(shingle_words=4, radius=4).deduplicate(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to 80% of the word count, favouring small sources. Null is a separate source."""
    nested_docs = docs.selectExpr("doc_id", "text", "source", "struct(*) AS whole")
    return mix_sources(nested_docs, MIXTURE).select("whole.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a 2048-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(
    spark: SparkSession, input_dir: str, output_dir: str, resume: bool = False
) -> str:
    """Like ``run``, but checkpoint under ``output_dir`` so a failure loses at most one stage.

    Returns a new directory with the padded ``sequences`` and the per-stage retention ``funnel``.
    """
    stage_outputs = run_stages(spark, STAGES, input_dir, f"{output_dir}/stages", resume)
    with new_edition(spark, f"{output_dir}/corpus") as version_dir:
        assemble_sequences(stage_outputs["packing"]).write.parquet(
            f"{version_dir}/sequences"
        )
        compute_stage_funnel(stage_outputs).write.parquet(f"{version_dir}/funnel")
    return version_dir


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="folder for the sequences and each stage's result"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    args = parser.parse_args(argv)
    with open_session() as spark:
        print(publish(spark, args.inputs, args.target, args.resume))
        release_scratch()


if __name__ == "__main__":
    main()
