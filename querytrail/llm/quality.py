"""A quality classifier that ranks documents with a Bradley-Terry model and thresholds at a corpus quantile.

A text's strength is linear in its features, and the probability that one text is preferred to another is the logistic
function of their strength difference. The weights are fitted on a bounded sample; the quantile is computed over all
documents. Each document is scored on its full text alone: null texts are treated as empty, and identical texts get the
same score and fall on the same side of the cutoff. Every row gets a result, even with a null or duplicate ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, xxhash64

from querytrail.llm.batches import slices
from querytrail.llm.frames import count_by_key, stored, select_texts
from querytrail.llm.text_features import (
    NUM_FEATURES,
    NUM_SHAPE_FEATURES,
    NUM_WORD_FEATURES,
    extract_features,
)

MAX_SAMPLE = 10_000
_PAIRS_PER_DOCUMENT = 4
_PENALTY = np.repeat([0.01, 10.0], [NUM_SHAPE_FEATURES, NUM_WORD_FEATURES])
_MAX_NEWTON_STEPS = 100
_PAIR_BATCH_SIZE = 2048

# Strengths are quantized to this step. Features are bounded, so the exact strength distribution is a small histogram.
_QUANTIZATION_STEP = 1 / 256


@dataclass(frozen=True)
class Ranker:
    """Fitted weights and the sorted strengths of the ``better`` and ``worse`` training texts."""

    weights: np.ndarray
    better: np.ndarray
    worse: np.ndarray

    def strength(self, text: Column) -> Column:
        weights = self.weights

        @arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            slice_strengths = [
                _compute_strengths(features, weights)
                for features in _iter_slice_features(texts)
            ]
            return pa.array(np.concatenate([np.empty(0), *slice_strengths]))

        return strength(text)


@dataclass(frozen=True)
class Quantiles:
    """The exact empirical distribution of strengths.

    ``shares[i]`` is the fraction of strengths below the threshold ``cuts[i]``, and ``gaps[i]`` is the distance between
    the strengths on either side of that threshold.
    """

    shares: np.ndarray
    cuts: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, strengths: DataFrame) -> Quantiles:
        values, counts = np.array(
            sorted(count_by_key(strengths, "strength").items()) or [(0.0, 1)]
        ).T
        edges = np.concatenate(
            [
                [values[0] - _QUANTIZATION_STEP],
                values,
                [values[-1] + _QUANTIZATION_STEP],
            ]
        )
        return cls(
            np.cumsum([0, *counts]) / counts.sum(),
            (edges[:-1] + edges[1:]) / 2,
            np.diff(edges),
        )

    def cutoff(self, share: float) -> float:
        """Return the strength threshold that rejects as many documents as possible without exceeding ``share``."""
        if not 0 <= share <= 1:
            raise ValueError("the share to reject must be from 0 to 1")
        return float(self.cuts[np.searchsorted(self.shares, share, side="right") - 1])

    def best_share(self, ranker: Ranker) -> float:
        """Return the quantile that misclassifies the fewest training texts, breaking ties by the widest gap."""
        errors = np.searchsorted(ranker.better, self.cuts) - np.searchsorted(
            ranker.worse, self.cuts
        )
        return float(self.shares[np.lexsort([-self.gaps, errors])[0]])


def fit_preferences(pairs: DataFrame, max_pairs: int = MAX_SAMPLE) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` hash-sampled pairs of ``better`` and ``worse`` texts."""
    sample = (
        pairs.select("better", "worse")
        .orderBy(xxhash64("better", "worse"))
        .limit(max_pairs)
    )
    features = sample.select(
        _features_column("better"), _features_column("worse")
    ).toArrow()
    better, worse = map(_to_feature_matrix, features.columns)
    return _fit(better, worse, np.arange(len(better)), np.arange(len(worse)))


def fit_labels(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_SAMPLE
) -> Ranker:
    """Fit a ranker on at most ``max_labelled`` hash-sampled documents whose ``quality`` in ``labels`` is 1 or 0.

    Each document is paired with a few from the other class, avoiding a full cross product. Null labels are ignored, and
    an ID with both labels counts in both classes. If either class is missing, all texts tie and none is rejected.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("int")
    ).filter("quality IN (0, 1)")
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hash_order = xxhash64("doc_id"), "doc_id", "quality"
    sampled_docs = select_texts(docs).join(
        broadcast(stored(matched_labels.orderBy(*hash_order).limit(max_labelled))),
        "doc_id",
    )
    features_df = sampled_docs.select(
        "doc_id", "quality", _features_column("text").alias("features")
    )
    sample = features_df.orderBy(*hash_order, "features").limit(max_labelled).toArrow()
    features = _to_feature_matrix(sample["features"])
    is_positive = sample["quality"].to_numpy() == 1
    positives = features[is_positive]
    negatives = features[~is_positive]
    if not len(positives) or not len(negatives):
        return Ranker(np.zeros(NUM_FEATURES), np.empty(0), np.empty(0))
    pair_indices = np.arange(_PAIRS_PER_DOCUMENT * max(len(positives), len(negatives)))
    shuffled_indices = np.random.default_rng(0).permutation(pair_indices)
    return _fit(
        positives,
        negatives,
        pair_indices % len(positives),
        shuffled_indices % len(negatives),
    )


def score_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    passing_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1, and an ``accepted`` flag for each row.

    The bottom ``reject_share`` of documents by strength are rejected; the default share minimizes training error. The
    score's odds are the odds of being preferred to a text at the cutoff, scaled so such a text gets ``passing_score``.
    """
    strengths = stored(
        select_texts(docs).select(
            "doc_id", ranker.strength(col("text")).alias("strength")
        )
    )
    margin = col("strength") - _compute_cutoff(strengths, ranker, reject_share)
    score = 1 / (1 + exp(-margin - math.log(passing_score / (1 - passing_score))))
    return strengths.withColumns({"score": score, "accepted": margin > 0})


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, with all columns. Scoring twice avoids shuffling the texts."""
    strength = ranker.strength(col("text"))
    return docs.filter(
        strength
        > _compute_cutoff(docs.select(strength.alias("strength")), ranker, reject_share)
    )


def _compute_cutoff(
    strengths: DataFrame, ranker: Ranker, reject_share: float | None
) -> float:
    quantiles = Quantiles.of(strengths)
    return quantiles.cutoff(
        quantiles.best_share(ranker) if reject_share is None else reject_share
    )


def _fit(
    better: np.ndarray,
    worse: np.ndarray,
    better_indices: np.ndarray,
    worse_indices: np.ndarray,
) -> Ranker:
    """Minimize the L2-regularized logistic loss of ``better[better_indices] - worse[worse_indices]``.

    Uses Newton's method, halving any step that increases the loss. Feature differences are computed in batches.
    """

    def iter_diffs() -> Iterator[np.ndarray]:
        for start in range(0, len(better_indices), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            yield better[better_indices[batch]].astype(np.float64) - worse[
                worse_indices[batch]
            ]

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            sum(np.logaddexp(0, -(diffs @ candidate)).sum() for diffs in iter_diffs())
            + _PENALTY @ candidate**2 / 2
        )

    weights = np.zeros(NUM_FEATURES)
    for _ in range(_MAX_NEWTON_STEPS):
        neg_gradient = -_PENALTY * weights
        hessian = np.diag(_PENALTY)
        for diffs in iter_diffs():
            error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
            neg_gradient += error_prob @ diffs
            hessian += (diffs.T * (error_prob * (1 - error_prob))) @ diffs
        step = np.linalg.solve(hessian, neg_gradient)
        if neg_gradient @ step < 1e-6:
            break
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights = weights + step
    return Ranker(
        weights,
        np.sort(_compute_strengths(better, weights)),
        np.sort(_compute_strengths(worse, weights)),
    )


def _compute_strengths(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (
        np.round((features * weights).sum(axis=1) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def _iter_slice_features(texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        extract_features(batch["text"]).astype(np.float32)
        for batch in slices([pa.record_batch({"text": texts})])
    )


def _features_column(text_col: str) -> Column:
    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for rows in _iter_slice_features(texts) for row in rows],
            pa.binary(),
        )

    return features(text_col)


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(
        -1, NUM_FEATURES
    )
