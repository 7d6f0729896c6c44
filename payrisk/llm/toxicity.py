"""Toxicity classifier: logistic regression trained by FTRL-proximal.

Features are hashed: words, word beginnings, pairs of neighbours and pairs with one word
between them. Every coordinate has its own learning rate, and the L1 term leaves most
weights at zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from payrisk.llm import learning

#: Features are numbered by their hash.
BUCKETS = 1 << 20
#: Everything that separates words, as a table for bytes.translate: ASCII signs become spaces.
_APART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Bytes of a word's beginning, which inflected forms of a word share.
_BEGINNING = 5


def features(text: str | None) -> np.ndarray:
    """Numbers of a text's n-grams and skip-grams, each once."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_APART).split()
    if not words:
        return np.zeros(0, dtype=np.uint32)
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    begun = np.fromiter((crc32(w[:_BEGINNING], 1) for w in words), np.uint64, len(words))
    pairs = single[:-1] * np.uint64(1_000_003) + single[1:]
    skips = single[:-2] * np.uint64(998_244_353) + single[2:]
    mixed = np.concatenate([single, begun, pairs, skips]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((mixed >> np.uint64(44)).astype(np.uint32))


@dataclass
class ToxicityModel:
    """Numbers and weights of the features that count, in order of their numbers."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, 0 to 1."""
        of = features(text)
        if not len(self.features) or not len(of):
            return float(learning.logistic(self.bias))
        at = np.minimum(np.searchsorted(self.features, of), len(self.features) - 1)
        return float(learning.logistic(self.weights[at][self.features[at] == of].sum() + self.bias))


def fit(
    rows: list[tuple[np.ndarray, int]], rate: float = 0.5, smooth: float = 1.0, l1: float = 6.0, l2: float = 1.0, rounds: int = 3
) -> ToxicityModel:
    """Run FTRL-proximal over feature numbers and labels 0 and 1. The bias has no penalty."""
    z, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    bias_z, bias_squares = 0.0, 0.0
    order = np.random.default_rng(5)

    def weights(z_of: np.ndarray, squares_of: np.ndarray) -> np.ndarray:
        steps = (smooth + np.sqrt(squares_of)) / rate + l2
        return np.where(np.abs(z_of) <= l1, 0.0, (np.sign(z_of) * l1 - z_of) / steps)

    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            of, label = rows[i]
            w = weights(z[of], squares[of])
            bias = -bias_z / ((smooth + bias_squares**0.5) / rate)
            gradient = float(learning.logistic(w.sum() + bias)) - label
            square = gradient * gradient
            z[of] += gradient - (np.sqrt(squares[of] + square) - np.sqrt(squares[of])) / rate * w
            squares[of] += square
            bias_z += gradient - ((bias_squares + square) ** 0.5 - bias_squares**0.5) / rate * bias
            bias_squares += square
    every = weights(z, squares)
    kept = np.flatnonzero(every)
    bias = -bias_z / ((smooth + bias_squares**0.5) / rate)
    return ToxicityModel(kept.astype(np.uint32), every[kept].astype(np.float32), float(bias))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 12_000
) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks 0 or 1, at most about ``rows`` of them, half from each class.

    Rows without a label or a document are passed over. With one class only, or none,
    every text gets the same score: the share of label 1, or 0.5.
    """
    none = np.zeros(0, np.uint32), np.zeros(0, np.float32)
    return learning.fit_on_sample(documents, labels, id_column, text, label, rows, features, fit, lambda share: ToxicityModel(*none, learning.logit(share)))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's score, or replace the column of that name; a null text scores like an empty one."""
    return learning.with_score(documents, model, text, name)
