"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over a few document-level features. Bad
texts vary widely in feature space while good ones cluster tightly, which per-class covariances
capture and a linear decision boundary cannot.
"""

import math
import operator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, count, crc32, expr, lit

from cartlake.llm.corpus import read_corpus
from cartlake.llm.words import apply_text_udf
from cartlake.operators.joins import join_lookup
from cartlake.sources.scratch import scratch_table

THRESHOLD = 0.7

_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "symbols": b"!#$%&*<>\\^`{|}~",
    "stops": b",.:;?",
    "line_breaks": b"\n",
}
_CHARACTER_CLASS_MATRIX = np.float64(
    [[code in chars for chars in _CHARACTER_CLASSES.values()] for code in range(256)]
)
STATISTICS = ("words", "word_length", "stutter", "repetition", *_CHARACTER_CLASSES)

# Smooth the ratios with pseudo-counts of plain text, so very short texts do not get extreme values.
_PRIOR_WORDS, _PRIOR_BYTES = 8, 48
_MIN_VARIANCE = 1e-6
_MAX_BROADCAST_IDS = 2_000_000


def text_statistics(text: Column | str) -> Column:
    """Compute `STATISTICS`, taking logs of sizes and square roots of ratios to stabilise variance."""
    return apply_text_udf(_compute_statistics, "array<double>", text)


def _compute_statistics(text: bytes) -> list[float]:
    words = text.split()
    n_words = len(words) + _PRIOR_WORDS
    n_bytes = len(text) + _PRIOR_BYTES
    char_class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CHARACTER_CLASS_MATRIX
    )
    return [
        math.log(n_words),
        math.log(n_bytes / n_words),
        math.sqrt(sum(map(operator.eq, words, words[1:])) / n_words),
        1 - math.log(len(set(words)) + _PRIOR_WORDS) / math.log(n_words),
        *np.sqrt(char_class_counts / n_bytes).tolist(),
    ]


@dataclass(frozen=True)
class Gaussian:
    """One class's distribution, with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square((points - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier. A class with no training examples is None."""

    bad: Gaussian | None
    good: Gaussian | None

    def score(self, features: Column | str) -> Column:
        """Return the probability that a text is good.

        It is always 1 if training had no bad examples, and otherwise 0 if it had no good ones.
        """
        bad, good = self.bad, self.good
        if bad is None or good is None:
            return lit(float(bad is None))

        @arrow_udf("double")
        def posterior(batch: pa.Array) -> pa.Array:
            points = batch.flatten().to_numpy().reshape(-1, len(STATISTICS))
            log_odds = good.log_density(points) - bad.log_density(points)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return posterior(features)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its text features as `statistics`."""
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on all `features_df` rows whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards its own
    diagonal by `shrinkage`. Moments are aggregated in Spark, so only one row per class is collected.
    Duplicate labels count once, a document with both labels counts in both classes, and null ids
    and labels are ignored.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    moments = _class_moments(join_lookup(features_df, valid_labels, "doc_id", "inner"))
    total = sum(n for n, _, _ in moments.values())
    pooled_cov = sum(n / total * covariance for n, _, covariance in moments.values())

    classes = {}
    for label, (n, mean, covariance) in moments.items():
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(blended_cov) + _MIN_VARIANCE)
        classes[label] = Gaussian.of(
            mean, (1 - shrinkage) * blended_cov + diagonal, n / total
        )
    return QualityModel(bad=classes.get(0), good=classes.get(1))


def _class_moments(
    training_df: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the row count, mean and covariance for each label."""
    n_features = len(STATISTICS)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    means_sql = ", ".join(f"avg(statistics[{i}])" for i in range(n_features))
    products_sql = ", ".join(
        f"avg(statistics[{i}] * statistics[{j}])" for i, j in pairs
    )
    agg_exprs = count("*"), expr(f"array({means_sql})"), expr(f"array({products_sql})")

    moments = {}
    for label, n, mean, mean_products in (
        training_df.groupBy("quality").agg(*agg_exprs).collect()
    ):
        second_moment = np.zeros((n_features, n_features))
        for (i, j), value in zip(pairs, mean_products, strict=True):
            second_moment[i, j] = second_moment[j, i] = value
        moments[label] = n, np.array(mean), second_moment - np.outer(mean, mean)
    return moments


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used to evaluate the model."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus(spark, corpus_dir, "labels").filter(~is_held_out())


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a model on the rows that have `labels`, then keep all rows scoring at least `threshold`.

    Scoring depends only on the text and needs no shuffle; duplicates are kept or dropped together.
    """
    model = fit_quality_model(
        extract_features(_prefilter_labelled(docs, labels)), labels
    )
    return docs.filter(model.score(text_statistics("text")) >= threshold)


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep labelled rows if their ids can be broadcast, or all rows to avoid shuffling texts."""
    ids = labels.select("doc_id")
    can_broadcast = ids.count() <= _MAX_BROADCAST_IDS
    return docs.join(broadcast(ids), "doc_id", "left_semi") if can_broadcast else docs


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each row's quality `score`, `predicted` label and `held_out` flag.

    Null and empty texts are scored like any other. A null id is not held out and has no label.
    """
    features_df = scratch_table(extract_features(read_corpus(spark, corpus_dir)))
    score = fit_quality_model(features_df, training_labels(spark, corpus_dir)).score(
        "statistics"
    )
    scored_df = features_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
