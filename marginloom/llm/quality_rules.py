"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Rows are evaluated independently, so duplicate rows get the same result and no shuffle is needed.
Null or empty text has no words and fails any rule that requires them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, size, struct, when

from marginloom.llm.documents import unnest_document, nest_document
from marginloom.llm.text import let_column
from marginloom.llm.text_statistics import STOP_WORDS, text_statistics


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for a text statistic."""

    statistic: str
    low: float = -inf
    high: float = inf


MIN_WORD_COUNT = Threshold("n_words", low=50)
MAX_REPETITION = Threshold("repeat_word_share", high=0.5)

# Based on the web-text rules of Rae et al., "Scaling Language Models" (2021), appendix A.
THRESHOLDS = (
    MIN_WORD_COUNT,
    MAX_REPETITION,
    Threshold("mean_word_length", low=3, high=10),
    Threshold("symbols_per_word", high=0.1),
    Threshold("non_letter_share", high=0.4),
    Threshold("capital_share", high=0.5),
    Threshold("stop_word_share", low=0.05),
    Threshold("dup_line_share", high=0.3),
    Threshold("bullet_line_share", high=0.9),
    Threshold("ellipsis_line_share", high=0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the stop words for the corpus's target languages."""

    thresholds: Sequence[Threshold] = THRESHOLDS
    stop_words: frozenset[str] = STOP_WORDS

    def __post_init__(self) -> None:
        if not self.thresholds:
            raise ValueError("there must be a threshold to apply")

    def judge(self, docs: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
        """Evaluate the rules, adding ``failed_rules``, ``kept`` and the statistics in ``metrics``.

        These overwrite existing columns of the same names.
        """
        evaluated = nest_document(docs, text="text").withColumn(
            "verdict", self._verdict(metrics)
        )
        return unnest_document(
            evaluated,
            **{name: f"verdict.{name}" for name in (*metrics, "failed_rules")},
            kept="size(verdict.failed_rules) = 0",
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that pass every rule, without adding columns."""
        return docs.filter(size(self._verdict(())["failed_rules"]) == 0)

    def _verdict(self, metrics: Sequence[str]) -> Column:
        def apply_rules(stats: Column) -> Column:
            failed_rules = (
                when(
                    ~stats[rule.statistic].between(rule.low, rule.high), rule.statistic
                )
                for rule in self.thresholds
            )
            return struct(
                *(stats[name].alias(name) for name in metrics),
                array_compact(array(*failed_rules)).alias("failed_rules"),
            )

        required_stats = [*metrics, *(rule.statistic for rule in self.thresholds)]
        return let_column(
            text_statistics(required_stats, stop_words=self.stop_words), apply_rules
        )
