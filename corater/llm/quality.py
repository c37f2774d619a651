"""Text quality classifier trained with positive-unlabeled (PU) learning.

Trusted documents are the positives, and the corpus is an unlabeled mixture of positive
(high-quality) and negative text. Given the class prior, the negative-class loss can be estimated
without negative labels by subtracting the positives' contribution from the corpus loss. Training
minimises the resulting risk with that estimate clamped at zero (Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator", 2017).

The model is linear in the output of ``extract_text_features`` and uses the logistic loss, so the
risk is convex and Newton's method converges in about ten passes. Each pass aggregates over all
documents, without sampling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count_if, exp, floor, lit, zip_with

from corater.llm.documents import text_or_empty
from corater.llm.text_features import FEATURE_NAMES, extract_text_features
from corater.llm.workspace import workspace
from corater.plans.scratch import materialize

QUALITY_THRESHOLD = 0.3
# Added to each standard deviation in the L2 penalty so constant features don't get large weights.
MIN_DEVIATION = 0.05
MIN_PENALTY = 1e-4
SEPARATION_PASSES = 3
MAX_PASSES = 30
TOLERANCE = 1e-4
SCORE_BINS = 100
CONFIDENCE = 0.9

# One weight per feature, followed by the bias.
N_WEIGHTS = len(FEATURE_NAMES) + 1


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier's ``weights`` and the class ``prior`` used in training."""

    weights: tuple[float, ...]
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted: DataFrame, prior: float | None = None
    ) -> "QualityModel":
        """Train on all ``docs``, treating those with a ``doc_id`` in ``trusted`` as positives.

        The prior is estimated if not provided. Duplicate documents each count, while trusted ids
        are deduplicated; null and unmatched trusted ids are ignored. If there are no trusted
        documents (e.g. empty input), the model scores every text 0.5.
        """
        trusted_ids = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
        with workspace(docs.sparkSession):
            examples = materialize(
                docs.select(
                    "doc_id", extract_text_features(text_or_empty()).alias("features")
                )
                .join(trusted_ids, "doc_id", "left")
                .select("features", col("trusted").isNotNull().alias("trusted"))
                .hint("rebalance")
            )
            initial_pass = _Pass.over(examples, np.zeros(N_WEIGHTS))
            if not initial_pass.trusted.count:
                return cls((0.0,) * N_WEIGHTS, 0.5 if prior is None else prior)
            training_set = _TrainingSet(examples, initial_pass)
            prior = training_set.estimated_prior() if prior is None else prior
            return cls(tuple(training_set.least_risk(prior).tolist()), prior)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        return _predict_probability(extract_text_features(text), self.weights)

    def accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving all columns unchanged."""
        return docs.filter(self.score(text_or_empty()) >= threshold)


@dataclass(frozen=True)
class _Loss:
    """Mean negative-label logistic loss over ``count`` documents, with its gradient and Hessian."""

    count: int
    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> "_Loss":
        value, gradient, hessian = np.split(
            sums[1:] / max(sums[0], 1), [1, 1 + N_WEIGHTS]
        )
        return cls(int(sums[0]), value.item(), gradient, hessian.reshape(N_WEIGHTS, -1))


@dataclass(frozen=True)
class _Pass:
    """Losses evaluated at ``weights`` on the full corpus and on its trusted subset."""

    weights: np.ndarray
    corpus: _Loss
    trusted: _Loss

    @classmethod
    def over(cls, examples: DataFrame, weights: np.ndarray) -> "_Pass":
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = (
                    batch["features"].flatten().to_numpy().reshape(-1, N_WEIGHTS - 1)
                )
                design_matrix = np.column_stack([features, np.ones(len(features))])
                is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
                sums = np.append(
                    _compute_loss_sums(design_matrix, weights),
                    _compute_loss_sums(design_matrix[is_trusted], weights),
                )
                yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        totals = np.zeros((2, 2 + N_WEIGHTS + N_WEIGHTS**2))
        partial_sums = examples.mapInArrow(
            compute_partial_sums, "place long, value double"
        )
        for index, value in (
            partial_sums.groupBy("place").sum("value").coalesce(1).collect()
        ):
            totals.flat[index] = value
        return cls(weights, *map(_Loss.from_sums, totals))


class _TrainingSet:
    """Materialized training examples and statistics from an initial pass with zero weights."""

    def __init__(self, examples: DataFrame, start: _Pass) -> None:
        self.examples, self.start = examples, start
        self.trusted_mean = 2 * start.trusted.gradient
        variance = 4 * np.diag(start.corpus.hessian) - (2 * start.corpus.gradient) ** 2
        stddev = np.sqrt(np.maximum(variance, 0)) + MIN_DEVIATION
        self.penalty = np.diag((1 / start.trusted.count + MIN_PENALTY) * stddev**2)

    def estimated_prior(self) -> float:
        """Estimate the positive class prior (Garg et al., "Mixture proportion estimation", 2021).

        A preliminary classifier separates trusted documents from the corpus. Above some score
        threshold the corpus contains only positives, so the prior is the fraction of the corpus
        above that threshold divided by the fraction of trusted documents above it.
        """
        current = self.start
        for _ in range(SEPARATION_PASSES):
            gradient = (
                current.corpus.gradient + current.trusted.gradient - self.trusted_mean
            )
            hessian = current.corpus.hessian + current.trusted.hessian + self.penalty
            step = np.linalg.solve(hessian, gradient + self.penalty @ current.weights)
            current = _Pass.over(self.examples, current.weights - step)
        score_bin = floor(
            SCORE_BINS * _predict_probability(col("features"), current.weights.tolist())
        )
        histogram = self.examples.groupBy(score_bin).agg(
            F.count("*"), count_if("trusted")
        )
        tail_counts = np.zeros((2, SCORE_BINS + 1))
        for bin_index, *counts in histogram.collect():
            tail_counts[:, : bin_index + 1] += np.array(counts)[:, None]
        corpus_fraction, trusted_fraction = (tail_counts / tail_counts[:, :1])[
            :, tail_counts[1] > 0
        ]
        margin = np.sqrt(math.log(4 / (1 - CONFIDENCE)) / (2 * tail_counts[:, 0])).sum()
        best_bin = np.argmin((corpus_fraction + margin) / trusted_fraction)
        return float(corpus_fraction[best_bin] / trusted_fraction[best_bin])

    def least_risk(self, prior: float) -> np.ndarray:
        """Return the weights that minimise the regularised non-negative PU risk."""
        current, multiplier = self.start, 1.0
        step, multiplier = self._newton_step(current, prior, multiplier)
        for _ in range(MAX_PASSES):
            candidate = _Pass.over(self.examples, current.weights - step)
            improvement = self._risk(current, prior) - self._risk(candidate, prior)
            if abs(improvement) < TOLERANCE:
                return candidate.weights
            if improvement < 0:
                step /= 2
            else:
                current = candidate
                step, multiplier = self._newton_step(current, prior, multiplier)
        return current.weights

    def _risk(self, current: _Pass, prior: float) -> float:
        pos_risk = prior * (current.trusted.value - self.trusted_mean @ current.weights)
        neg_risk = current.corpus.value - prior * current.trusted.value
        return (
            pos_risk
            + max(neg_risk, 0)
            + current.weights @ self.penalty @ current.weights / 2
        )

    def _newton_step(
        self, current: _Pass, prior: float, multiplier: float
    ) -> tuple[np.ndarray, float]:
        """Compute a Newton step that reduces the negative-class risk no further than 0.

        Also return the updated Lagrange ``multiplier`` for that risk term.
        """
        neg_risk = current.corpus.value - prior * current.trusted.value
        neg_gradient = current.corpus.gradient - prior * current.trusted.gradient
        gradient = (
            prior * (current.trusted.gradient - self.trusted_mean)
            + self.penalty @ current.weights
        )
        hessian = (
            1 - multiplier
        ) * prior * current.trusted.hessian + multiplier * current.corpus.hessian
        step, neg_step = np.linalg.solve(
            hessian + self.penalty, np.c_[gradient, neg_gradient]
        ).T
        slope = max(neg_gradient @ neg_step, np.finfo(float).eps)
        multiplier = float(np.clip((neg_risk - neg_gradient @ step) / slope, 0, 1))
        return step + multiplier * neg_step, multiplier


def _compute_loss_sums(design_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    losses = np.logaddexp(0, design_matrix @ weights)
    probs = -np.expm1(-losses)
    hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix
    return np.concatenate(
        [[len(design_matrix), losses.sum()], probs @ design_matrix, hessian.ravel()]
    )


def _predict_probability(
    features: Column, weights: tuple[float, ...] | list[float]
) -> Column:
    *coefficients, bias = weights
    terms = zip_with(features, lit(coefficients), lambda feature, coef: feature * coef)
    return 1 / (1 + exp(-aggregate(terms, lit(bias), lambda acc, term: acc + term)))
