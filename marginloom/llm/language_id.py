"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed byte n-grams of the whole text.
Families are classified one-vs-rest. Within the predicted family, the language is chosen by
one-vs-one voting, so each SVM only has to learn to distinguish two languages.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from marginloom.functions.expressions import named_columns
from marginloom.llm.batches import get_byte_buffers, select_ids_and_texts
from marginloom.operators.joins import lookup
from marginloom.sources.files import Files
from marginloom.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_BATCH_SIZE = 512
_HAS_LETTER = r"text RLIKE '\\p{L}'"
_MAX_EPOCHS = 100
_TOLERANCE = 0.01
# Scales an SVM decision value so that a point on the margin has a confidence of 0.95.
_CONFIDENCE_SCALE = 3.0


@dataclass(frozen=True)
class _FamilyClassifier:
    name: str
    languages: list[str]
    # One-vs-one SVM weights, one row per language pair in order. Positive predicts the first.
    duels: np.ndarray

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its lowest pairwise confidence.

        That confidence also breaks ties.
        """
        num_languages = len(self.languages)
        first, second = np.triu_indices(num_languages, 1)
        scores = np.ones((len(features), num_languages, num_languages))
        scores[:, first, second] = _confidence(features @ self.duels.T)
        scores[:, second, first] = 1 - scores[:, first, second]
        min_scores = scores.min(axis=2)
        winner = ((scores > 0.5).sum(axis=2) + min_scores).argmax(axis=1)
        return (
            np.array(self.languages, object)[winner],
            min_scores[np.arange(len(winner)), winner],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a one-vs-rest SVM per family and one-vs-one SVMs within each."""

    machines: np.ndarray
    families: list[_FamilyClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Iterable[str]] = FAMILIES,
        max_rows: int = 4000,
        cost: float = 10.0,
    ) -> LanguageIdentifier:
        """Train a ``lang`` classifier on at most ``max_rows`` texts, roughly balanced by language.

        Rows with no language label or no letters are ignored, and duplicate texts count once.
        """
        features, labels = _sample_training_data(docs, max_rows)
        family_by_lang = {
            lang: name for name, members in families.items() for lang in members
        }
        family_labels = np.array(
            [family_by_lang.get(label, label) for label in labels], object
        )
        classifiers, family_weights = [], []
        for name in sorted(set(family_labels)):
            languages = sorted(set(labels[family_labels == name]))
            pairwise_weights = []
            for first, second in combinations(languages, 2):
                mask = (labels == first) | (labels == second)
                pairwise_weights.append(
                    fit_svm(features[mask], labels[mask] == first, cost)
                )
            classifiers.append(
                _FamilyClassifier(name, languages, _to_feature_matrix(pairwise_weights))
            )
            family_weights.append(fit_svm(features, family_labels == name, cost))
        return cls(_to_feature_matrix(family_weights), classifiers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load a saved model from the JSON file at ``path``."""
        saved = json.loads(Files(spark).read_text(path))
        families = [
            _FamilyClassifier(
                family["name"], family["languages"], _to_feature_matrix(family["duels"])
            )
            for family in saved["families"]
        ]
        return cls(_to_feature_matrix(saved["machines"]), families)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a JSON file, for use on corpora without language labels."""
        Files(spark).write_text(
            path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``family``, ``lang_pred`` and a ``score`` from 0 to 1 for each row.

        Predictions depend only on the text, so duplicate rows get the same result. The prediction
        is "und" with score 0 if the text is null or has no letters, or if the model had no
        training data. Ties are broken by name order.
        """
        texts = select_ids_and_texts(docs).selectExpr(
            "*", f"{_HAS_LETTER} AS has_letter"
        )
        return texts.mapInArrow(
            self._identify,
            "doc_id bigint, family string, lang_pred string, score double",
        )

    def _identify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            families, languages = np.full((2, len(batch)), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            features = _extract_features(batch["text"])
            margins = features @ self.machines.T
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            for index, family in enumerate(self.families):
                mask = has_letter & (margins.argmax(axis=1) == index)
                families[mask] = family.name
                languages[mask], scores[mask] = family.vote(features[mask])
                scores[mask] *= _confidence(margins[mask, index])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "family": families,
                    "lang_pred": languages,
                    "score": scores,
                }
            )


def fit_svm(features: np.ndarray, is_positive: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    signs = np.where(is_positive, 1.0, -1.0)
    diag_term = 1 / (2 * cost)
    hessian_diag = np.einsum("ij,ij->i", features, features) + diag_term
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        gradients = signs * (features @ weights) - 1 + diag_term * duals
        active_set = np.flatnonzero(
            np.where(duals > 0, abs(gradients), -gradients) > _TOLERANCE
        )
        if not len(active_set):
            break
        for row in rng.permutation(active_set):
            gradient = (
                signs[row] * (features[row] @ weights) - 1 + diag_term * duals[row]
            )
            delta = max(-gradient / hessian_diag[row], -duals[row])
            duals[row] += delta
            weights += float(delta * signs[row]) * features[row]
    return weights


def _sample_training_data(
    docs: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a stratified sample, selecting texts by estimated hash rank within each language."""
    valid_docs = select_ids_and_texts(docs, "lang").filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    labelled = valid_docs.selectExpr("lang", "text", "xxhash64(lang, text) AS draw")
    hashes = materialize(labelled.select("lang", "draw").distinct())
    stats = materialize(
        hashes.groupBy("lang").agg(*named_columns(texts="count(*)", lowest="min(draw)"))
    )
    sampled_hashes = (
        lookup(hashes, stats, "lang")
        .orderBy(expr("(double(draw) - lowest) * texts"), "draw")
        .limit(max_rows)
        .select("draw")
    )
    sample = (
        labelled.join(broadcast(sampled_hashes), "draw")
        .distinct()
        .mapInArrow(_featurize_batches, "draw bigint, lang string, features binary")
        .toArrow()
        .sort_by("draw")
    )
    features = [
        np.frombuffer(row.as_buffer(), np.float16) for row in sample["features"]
    ]
    return _to_feature_matrix(features), np.array(sample["lang"].to_pylist(), object)


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        rows = [
            row.tobytes() for row in _extract_features(batch["text"]).astype(np.float16)
        ]
        yield batch.drop_columns("text").append_column("features", pa.array(rows))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return each text's square-rooted n-gram frequencies (unit L2 norm), plus a bias term."""
    data, offsets = get_byte_buffers(pc.utf8_lower(texts))
    counts = np.zeros((len(texts), _NUM_FEATURES + 1), np.float32)
    for row, start, end in zip(counts, offsets, offsets[1:]):
        text_bytes = data[start:end]
        ngrams = np.ones(len(text_bytes) + 1, np.uint32)
        for length in range(_MAX_NGRAM_LENGTH):
            ngrams = (ngrams[:-1] ^ text_bytes[length:]) * np.uint32(0x9E3779B1)
            row += np.bincount(ngrams >> (32 - _FEATURE_BITS), minlength=len(row))
    features = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    features[:, -1] = 1
    return features


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            yield batch.slice(start, _BATCH_SIZE)


def _to_feature_matrix(rows: list[np.ndarray]) -> np.ndarray:
    return np.array(rows, np.float32).reshape(len(rows), _NUM_FEATURES + 1)


def _confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_CONFIDENCE_SCALE / 2 * margins.astype(float))) / 2
