"""Model-based quality filtering with a sparse rule ensemble over text statistics.

The rules compile to a Spark expression, so scoring needs no Python UDF or shuffle and computes only
the features that the rules use. Duplicate rows get the same score. Null text is scored as empty
text, whose statistics are all 0.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from marginloom.functions.expressions import named_columns
from marginloom.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from marginloom.llm.text import let_column
from marginloom.llm.text_statistics import text_statistics
from marginloom.sources.files import Files

# The distinct word ratio captures repetition and is much cheaper to compute than repeated n-grams.
FEATURES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbols_per_word",
    "distinct_word_share",
    "stop_word_share",
    "non_letter_share",
    "capital_share",
    "digit_share",
    "dup_line_share",
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted rule ensemble and the minimum score for a document to count as high quality."""

    ensemble: RuleEnsemble
    threshold: float = 0.3

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        threshold: float = 0.3,
    ) -> QualityClassifier:
        """Fit to ``labels.quality`` on at most ``max_rows`` documents, sampled by ``doc_id`` hash.

        Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting
        labels for a document resolve to 0. Duplicate rows count once.
        """
        sampled_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(*named_columns(label="min(quality)"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_rows)
        )
        sample = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "label", text_statistics(FEATURES).alias("measured"))
            .distinct()
            .orderBy("doc_id", "measured")
            .take(max_rows)
        )
        features = {
            n: np.array([row.measured[n] for row in sample], float) for n in FEATURES
        }
        return cls(
            fit_rule_ensemble(features, np.array([row.label for row in sample])),
            threshold,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier from the JSON file at ``path``."""
        model = json.loads(Files(spark).read_text(path))
        weights = {
            tuple(Condition(**condition) for condition in rule["conditions"]): rule[
                "weight"
            ]
            for rule in model["rules"]
        }
        return cls(RuleEnsemble(model["intercept"], weights), model["threshold"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON so later crawls can be scored consistently without labels."""
        rules = [
            {"weight": weight, "conditions": [asdict(condition) for condition in rule]}
            for rule, weight in self.ensemble.weights.items()
        ]
        model = {
            "threshold": self.threshold,
            "intercept": self.ensemble.intercept,
            "rules": rules,
        }
        Files(spark).write_text(path, json.dumps(model, indent=2))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``score`` (0 to 1) and ``predicted`` columns of ``docs``."""
        predicted = (col("score") >= self.threshold).cast("int")
        return docs.withColumn("score", self._score()).withColumn(
            "predicted", predicted
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows predicted to be high quality, without adding columns."""
        return docs.filter(self._score() >= self.threshold)

    def _score(self) -> Column:
        if not self.ensemble.features:
            return self.ensemble.probability(lit(None))
        return let_column(
            text_statistics(self.ensemble.features), self.ensemble.probability
        )
