"""Sparse logistic regression on hashed features, trained by FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
They are sequential, so each task trains on its own shard of the examples and the weights are
averaged (Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import iter_chunks, offsets_to_segment_ids, find_run_offsets
from tripmart.llm.frames import materialize_lookup
from tripmart.workspace import materialize_with_metrics

FEATURE_BITS = 21
SHARD_EXAMPLES = 4000

_CHUNK_BYTES = 256 << 10
_PRIOR_COUNT = 3


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row offsets, feature indices and values."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, size: int, groups: list[tuple[np.ndarray, np.ndarray]]
    ) -> SparseRows:
        """Build feature counts for ``size`` rows from pairs of row indices and feature hashes."""
        shift = 64 - FEATURE_BITS
        keys = np.concatenate(
            [
                rows << FEATURE_BITS | (hashes >> shift).view(np.int64)
                for rows, hashes in groups
            ]
        )
        keys.sort()
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        offsets = np.searchsorted(keys, np.arange(size + 1) << FEATURE_BITS)
        return cls(
            offsets,
            keys & (1 << FEATURE_BITS) - 1,
            np.diff(run_offsets).astype(np.float32),
        )


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one weight per hashed feature, followed by the intercept."""

    featurize: Featurizer
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = []
        for chunk in iter_chunks(texts, _CHUNK_BYTES):
            offsets, features, values = self.featurize(chunk)
            margins.append(
                np.bincount(
                    offsets_to_segment_ids(offsets),
                    self.weights[features] * values,
                    len(chunk),
                )
            )
        return _sigmoid(np.concatenate(margins) + self.weights[-1])


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(sum(grad**2)))``.

    With ``by_lift``, each feature is scaled by the log ratio of its rates in positive and negative
    examples, clipped at zero (based on Wang and Manning, "Baselines and Bigrams", 2012). This works
    well when a few highly predictive words determine the label.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    by_lift: bool = False

    def train(
        self, texts: pa.Array, labels: np.ndarray, featurize: Featurizer
    ) -> np.ndarray:
        """Train on one shard for ``epochs`` shuffled passes and return the weights."""
        intercept_index = np.int32(1 << FEATURE_BITS)
        rows = []
        for offsets, features, values in map(
            featurize, iter_chunks(texts, _CHUNK_BYTES)
        ):
            for start, end in pairwise(offsets):
                row_features = np.append(
                    features[start:end].astype(np.int32), intercept_index
                )
                rows.append((row_features, np.append(values[start:end], np.float32(1))))

        z, grad_sq_sums = np.zeros((2, intercept_index + 1))
        scales = self._scales([features for features, _ in rows], labels)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(rows)):
                features, values = rows[row]
                values = values * scales[features]
                old_z = z[features]
                old_sq_sums = grad_sq_sums[features]
                weights = self._weights(old_z, old_sq_sums)
                gradient = (_sigmoid((weights * values).sum()) - labels[row]) * values
                grad_sq_sums[features] = new_sq_sums = old_sq_sums + gradient**2
                sigma = (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / self.alpha
                z[features] = old_z + gradient - sigma * weights
        return self._weights(z, grad_sq_sums) * scales

    def _scales(self, rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        if not self.by_lift:
            return np.ones((1 << FEATURE_BITS) + 1, np.float32)
        # Smooth each feature with pseudocounts, split in proportion to the class sizes.
        class_sizes = np.bincount(labels, minlength=2) + 1
        rates = np.full(
            (2, (1 << FEATURE_BITS) + 1), _PRIOR_COUNT / class_sizes.sum(), np.float32
        )
        for features, label in zip(rows, labels):
            rates[label, features] += 1 / class_sizes[label]
        log_ratios = np.maximum(np.log(rates[1] / rates[0]), 0)
        return np.append(log_ratios[:-1], log_ratios.max(initial=1))

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def fit_linear_model(
    examples: DataFrame, featurize: Featurizer, optimizer: Ftrl
) -> LinearModel:
    """Fit a model that predicts ``label`` (0 or 1) from ``text``. With no examples it predicts 0.5.

    The result depends only on the examples, not on their order or partitioning.
    """
    rows, metrics, _ = materialize_with_metrics(
        examples.select("text", "label"), size=F.count("*")
    )
    n_shards = max(1, -(-metrics["size"] // SHARD_EXAMPLES))

    def train_shard(shard: pa.Table) -> pa.Table:
        texts, labels = shard.sort_by(
            [("text", "ascending"), ("label", "ascending")]
        ).columns
        weights = optimizer.train(texts.combine_chunks(), labels.to_numpy(), featurize)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    by_shard = rows.groupBy(F.pmod(F.xxhash64("text"), F.lit(n_shards)))
    shard_weights = by_shard.applyInArrow(train_shard, "feature long, weight double")
    features, sums = shard_weights.groupBy("feature").sum("weight").toArrow().columns
    weights = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    weights[features.to_numpy()] = sums.to_numpy() / n_shards
    return LinearModel(featurize, weights)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` labels by hash and return distinct (``text``, ``label``) pairs.

    Labels with a null id or a value other than 0 or 1 are ignored, and the rest are deduplicated. A
    text with both labels yields one example per class.
    """
    valid = labels.select("doc_id", F.col(label_col).alias("label")).where(
        F.col("label").isin(0, 1)
    )
    valid = valid.dropna().distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = valid.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labels)
    examples = docs.select("doc_id", "text").join(materialize_lookup(sample), "doc_id")
    return (
        examples.select("text", F.col("label").cast("int"))
        .fillna({"text": ""})
        .distinct()
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
