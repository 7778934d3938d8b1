"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-length dot product. Each
partition computes partial sums of the normal equations, so the fit uses every labelled row and transfers only one
small matrix per task. Isotonic regression maps the ridge score to a probability. It is fitted on leave-one-out
scores, so the calibration reflects the model's uncertainty on unseen rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.llm.text_statistics import compute_text_counts, text_ratio_columns
from touchloom.operators.joins import skew_join
from touchloom.sources.scratch import materialize, scratch_scope

FOURIER_FEATURES = 256
BANDWIDTH = 4.0
RIDGE = 0.1

_CALIBRATION_BINS = 200


@dataclass(frozen=True)
class FourierFeatureMap:
    """Features whose dot product approximates a Gaussian kernel on the standardised statistics."""

    mean: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            statistics.flatten().to_numpy().reshape(-1, len(self.mean)) - self.mean
        ) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for the ``features``, and an isotonic calibration curve (``knots``, ``probabilities``)."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` vector for each full text, materialized for both training and scoring.

    The statistics depend only on each row's own ``text``, and are all 0 for null and blank texts.
    """
    return compute_text_counts(docs, "doc_id").select(
        "doc_id", F.array(*_build_statistic_columns()).alias("statistics")
    )


def train_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    num_features: int = FOURIER_FEATURES,
    bandwidth: float = BANDWIDTH,
    ridge: float = RIDGE,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents in ``doc_stats`` for which ``labels`` has a ``quality`` of 0 or 1.

    Null labels, null ids and labels without a matching document are ignored. Multiple labels for an id are averaged.
    With a single class, all scores are biased towards that class. With no labels, every score is 0.5.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    with scratch_scope(doc_stats.sparkSession):
        examples = materialize(
            skew_join(doc_stats, targets, ["doc_id"]).select("statistics", "target")
        )
        feature_map = _fit_fourier_map(examples, num_features, bandwidth, seed)
        moments = _compute_normal_equations(examples, feature_map)
        # Invert by eigendecomposition: threaded LU in some OpenBLAS builds deadlocks after the process starts a JVM.
        inverse = np.linalg.pinv(
            moments[:, :-1] + ridge * np.eye(len(moments)), hermitian=True
        )
        weights = inverse @ moments[:, -1]
        bins = _bin_leave_one_out_scores(
            examples, feature_map, weights, inverse
        ).collect()
    return QualityModel(feature_map, weights, *fit_isotonic_curve(sorted(bins)))


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= 0.5``).

    Every row is scored, including null texts and duplicates. Empty input gives an empty result.
    """

    @F.arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                model.features(statistics) @ model.weights,
                model.knots,
                model.probabilities,
            )
        )

    scored = doc_stats.select(
        "doc_id", predict_probability("statistics").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ``bins`` of (mean score, target sum, count), sorted by ascending score.

    Returns the mean score and the probability of each pool. A pseudo-count of half an opposite-class example at
    each end keeps the probabilities strictly between 0 and 1.
    """
    if not bins:
        return np.zeros(1), np.full(1, 0.5)
    sums = np.array(
        [(score * count, positives, count) for score, positives, count in bins],
        dtype=float,
    )
    sums[0] += 0.5 * np.array([bins[0][0], 1, 1])
    sums[-1] += 0.5 * np.array([bins[-1][0], 0, 1])
    pools: list[np.ndarray] = []
    for pool in sums:
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.transpose(pools)
    return score_sums / counts, positives / counts


def _build_statistic_columns() -> list[Column]:
    """Apply a log transform to lengths and a square root to ratios, so that long tails do not dominate distances."""
    ratios = {name: F.zeroifnull(ratio) for name, ratio in text_ratio_columns().items()}
    lengths = [F.col("n_words"), ratios.pop("word_length"), ratios.pop("line_length")]
    return [*map(F.log1p, lengths), *map(F.sqrt, ratios.values())]


def _fit_fourier_map(
    examples: DataFrame, num_features: int, bandwidth: float, seed: int
) -> FourierFeatureMap:
    columns = [
        F.col("statistics")[index] for index in range(len(_build_statistic_columns()))
    ]
    aggregates = (
        F.array(*(F.zeroifnull(agg_fn(column)) for column in columns))
        for agg_fn in (F.avg, F.stddev_pop)
    )
    mean, stddev = map(np.array, examples.agg(*aggregates).first())
    scale = bandwidth * np.where(stddev > 1e-9, stddev, 1)
    return FourierFeatureMap(
        mean,
        np.random.default_rng(seed).normal(size=(len(mean), num_features // 2))
        / scale[:, np.newaxis],
    )


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Return the Gram matrix of the features, with the feature-target products appended as the last column."""
    dim = 2 * feature_map.frequencies.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim + 1))
        for batch in batches:
            features = feature_map(batch["statistics"])
            total += features.T @ np.column_stack(
                [features, batch["target"].to_numpy()]
            )
        yield pa.record_batch({"moments": [total.tobytes()]})

    partial_sums = examples.mapInArrow(sum_partition, "moments binary").rdd.map(
        lambda row: np.frombuffer(row.moments)
    )
    return partial_sums.treeAggregate(
        np.zeros(dim * (dim + 1)), np.add, np.add, depth=3
    ).reshape(dim, dim + 1)


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatureMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> DataFrame:
    """Compute each example's leave-one-out score and aggregate the scores into a fixed number of bins."""

    @F.arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, targets: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        return pa.array(
            (features @ weights - leverage * targets.to_numpy()) / (1 - leverage)
        )

    scored = examples.select(
        predict_leave_one_out("statistics", "target").alias("score"), "target"
    )
    score_bin = F.round(
        F.expr("least(greatest(score, 0), 1)") * _CALIBRATION_BINS
    ).alias("bin")
    return (
        scored.groupBy(score_bin)
        .agg(F.avg("score"), F.sum("target"), F.count("*"))
        .drop("bin")
    )
