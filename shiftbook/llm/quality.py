"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
One model is trained per shard in parallel, and their weights are averaged (Mann et al., "Efficient
Large-Scale Distributed Training of Conditional Maximum Entropy Models", 2009). Scoring is one
sparse dot product per text and needs no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.arrays import counted, splitmix64, sigmoid
from shiftbook.llm.corpus import sample_labelled_documents
from shiftbook.llm.tasks import (
    Columns,
    map_groups,
    map_text,
    columns_to_numpy,
    split_batches,
    storing,
)
from shiftbook.llm.words import LETTERS_AND_DIGITS, SYMBOLS, split_words

# Target amount of text per training task. Each task keeps its features in memory between epochs.
SHARD_BYTES = 8 << 20

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HashedNgrams:
    """Lower-cased word n-grams of up to ``longest`` words, hashed into ``2 ** bits`` features.

    A run of punctuation or symbols counts as a word, since such noise often indicates low-quality text.
    An immediately repeated n-gram maps to a fixed repetition feature, regardless of the words it contains.
    """

    longest: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        """The number of features. The last one is the bias term and is 1 for every text."""
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse text indices, feature indices and L2-normalised log counts, sorted by text."""
        words = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS, SYMBOLS)
        bias_index = self.size - 1
        key_arrays = [np.arange(len(texts)) * self.size + bias_index]
        hashes = words.hashes
        for offset in range(self.longest):
            if offset:
                hashes = splitmix64(hashes[:-1]) + words.hashes[offset:]
            text_indices = words.owners[offset:]
            features = (hashes >> (64 - self.bits)).astype(np.int64)
            repeats = np.flatnonzero(hashes[offset + 1 :] == hashes[: -offset - 1])
            features[
                repeats[words.owners[repeats] == text_indices[repeats + offset + 1]]
                + offset
                + 1
            ] = offset
            key_arrays.append(
                (text_indices * self.size + features)[
                    text_indices == words.owners[: len(text_indices)]
                ]
            )
        keys, counts = counted(np.concatenate(key_arrays))
        text_indices, features = np.divmod(keys, self.size)
        values = np.where(features == bias_index, 0, 1 + np.log(counts))
        norms = np.sqrt(np.bincount(text_indices, values**2)).clip(min=1)
        return (
            text_indices,
            features,
            np.where(features == bias_index, 1, values / norms[text_indices]),
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with a per-feature learning rate of ``alpha / (beta + |gradients|)``."""

    alpha: float = 4.0
    beta: float = 0.3
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 4

    def fit(
        self, rows: list[SparseRow], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Return the weights after ``epochs`` passes over the rows, with one update per row."""
        # z and n follow the paper's notation: the accumulated adjusted gradients and squared gradients.
        z = np.zeros(num_features)
        n = np.zeros(num_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row_index in rng.permutation(len(rows)):
                features, values = rows[row_index]
                z_old, n_old = z[features], n[features]
                weights = self._leader(z_old, n_old)
                gradient = (sigmoid(weights @ values) - labels[row_index]) * values
                n[features] = n_new = n_old + gradient**2
                z[features] = (
                    z_old
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; zero where ``|z| <= l1``."""
        denominator = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return (z.clip(-self.l1, self.l1) - z) / denominator


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature, so its size does not depend on the corpus."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed on the full text without truncation.

        A text that is null, empty or has no words is scored on the bias alone.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_quality(texts: pa.Array) -> np.ndarray:
            text_indices, features, values = broadcast_model.value.ngrams.of(texts)
            return sigmoid(
                np.bincount(
                    text_indices, broadcast_model.value.weights[features] * values
                )
            )

        return map_text(text, score_quality, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    ngrams: HashedNgrams = HashedNgrams(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` documents chosen by `sample_labelled_documents`.

    Null ids and null or conflicting labels are excluded, duplicate rows count once, and other
    columns are ignored. With no training examples, every text scores 0.5.
    """

    def train_shard(shard: pa.Table) -> Columns:
        shard, rows = shard.sort_by("doc_id"), []
        for batch in split_batches(shard.to_batches(), "text"):
            text_indices, features, values = ngrams.of(batch["text"])
            split_points = np.flatnonzero(np.diff(text_indices)) + 1
            rows += zip(
                np.split(features, split_points), np.split(values, split_points)
            )
        local_weights = optimizer.fit(rows, shard["label"].to_numpy(), ngrams.size)
        nonzero_features = np.flatnonzero(local_weights)
        return {
            "feature": nonzero_features,
            "weight": local_weights[nonzero_features] * len(rows),
        }

    with storing(docs.sparkSession) as materialise:
        examples = materialise(sample_labelled_documents(docs, labels, max_examples))
        num_examples, total_bytes = examples.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        shard_id = F.pmod(
            F.hash("doc_id"), F.lit(math.ceil((total_bytes or 1) / shard_bytes))
        )
        sharded = examples.withColumn("shard", shard_id)
        shard_weights = map_groups(
            sharded, ["shard"], train_shard, "feature long, weight double"
        )
        summed_weights = (
            shard_weights.groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
    features, sums = columns_to_numpy(summed_weights, "feature", "weight")
    weights = np.zeros(ngrams.size, np.float32)
    weights[features] = sums / max(num_examples, 1)
    return QualityModel(ngrams, weights)
