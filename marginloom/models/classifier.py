"""Logistic regression on low-cardinality features, with evaluation against a baseline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marginloom.functions.expressions import named_columns
from marginloom.sources.scratch import checkpoint

_NUM_HASH_FEATURES = 2**13
# The ridge penalty, as the precision of a normal prior on each log-odds coefficient.
_PRIOR_PRECISION = 2.0


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier.

    String features are hashed as categoricals, so unseen values have no effect. Nulls are ignored.
    """

    features: Mapping[str, str]
    base_rate: float
    model: PipelineModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, features: Mapping[str, str]
    ) -> Classifier:
        """Fit on ``features``, a mapping of names to low-cardinality SQL expressions.

        Rows with the same label and features are first aggregated into one weighted row, so the
        training data is scanned once and the cost per iteration does not grow with its size.
        """
        feature_exprs = {
            f"feature_{name}": expression for name, expression in features.items()
        }
        weighted_df = checkpoint(
            train_df.groupBy(
                *named_columns(label=f"double({label_col})", **feature_exprs)
            ).agg(*named_columns(weight="count(*)"))
        )
        num_rows, num_positives = weighted_df.selectExpr(
            "sum(weight)", "sum(weight * label)"
        ).first()
        if not num_rows or num_positives in (0, num_rows):
            return cls(
                feature_exprs, ((num_positives or 0) + 1) / ((num_rows or 0) + 2), None
            )
        stages = [
            FeatureHasher(
                inputCols=list(feature_exprs),
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            LogisticRegression(
                weightCol="weight",
                regParam=_PRIOR_PRECISION / num_rows,
                standardization=False,
                tol=1e-5,
            ),
        ]
        return cls(
            feature_exprs,
            num_positives / num_rows,
            Pipeline(stages=stages).fit(weighted_df),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_col``."""
        if self.model is None:
            return df.withColumn(output_col, lit(self.base_rate))
        scored = self.model.transform(df.select("*", *named_columns(**self.features)))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def compute_brier_scores(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the Brier scores (MSE) of the model and ``baseline`` on labeled rows."""
    return scored.selectExpr(
        f"count({label_col}) AS held_out_rows",
        f"avg(pow(int({label_col}) - {probability_col}, 2)) AS model_mse",
        f"avg(pow(int({label_col}) - baseline, 2)) AS baseline_mse",
    ).selectExpr("*", "1 - try_divide(model_mse, baseline_mse) AS skill")
