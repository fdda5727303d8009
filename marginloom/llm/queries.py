"""Ready-made corpus queries. Each takes a session and a folder with ``documents.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, expr, lit

from marginloom.llm.documents import in_fold, read_documents, read_labels
from marginloom.llm.language_id import LanguageIdentifier
from marginloom.llm.language_model.training import fit_language_model
from marginloom.llm.mixing import mix_sources
from marginloom.llm.packing import pack_pieces
from marginloom.llm.quality_classifier import QualityClassifier
from marginloom.llm.quality_rules import MAX_REPETITION, MIN_WORD_COUNT, QualityRules
from marginloom.llm.sharding import assign_shards
from marginloom.llm.simhash import SimHash
from marginloom.llm.tokenizing import tokenize_into_pieces, default_tokenizer


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID among its near duplicates."""
    groups = SimHash().groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size with near-uniform sources and at most four epochs."""
    return mix_sources(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a Pitman-Yor model trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=7)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    scored = fit_quality_classifier(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(0, folds=5).alias("held_out"), "score", "predicted"
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the labeled documents in ``data_dir``, holding out 20% for evaluation."""
    labels = read_labels(spark, data_dir).filter(~in_fold(0, folds=5))
    return QualityClassifier.fit(read_documents(spark, data_dir), labels)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(read_documents(spark, data_dir), range(256))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 2048-token sequences and its token IDs' CRC-32."""
    pieces = tokenize_into_pieces(read_documents(spark, data_dir), default_tokenizer())
    return pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and failed rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_rules = lit([MIN_WORD_COUNT.statistic, MAX_REPETITION.statistic])
    evaluated = QualityRules().judge(read_documents(spark, data_dir), count_cols)
    return evaluated.select(
        "doc_id",
        *count_cols,
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )
