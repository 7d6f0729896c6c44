"""Quality classifier: a support vector machine on Naive Bayes features.

Features are indicators of n-grams. Each is scaled by the log ratio of its shares in
the two classes, and a linear model with hinge loss is fitted to them by dual coordinate
descent. Its margin becomes a probability by a logistic curve fitted on other rows.

N-grams are taken over three views of a text: its words, the kinds of its characters
(which show shouting, markup and stray signs) and where a word repeats the one before.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from payrisk.llm import learning

#: Features are numbered by their hash.
BUCKETS = 1 << 18


@cache
def _kinds() -> np.ndarray:
    """Kind of each UTF-16 unit: space, lower, upper, digit, or the sign itself."""
    kinds = np.zeros(0x10000, dtype=np.int64)
    for code in range(0x10000):
        sign = chr(code)
        kinds[code] = 1 if sign.isspace() else 3 if sign.isupper() else 2 if sign.isalpha() else 4 if sign.isdigit() else 5 + code % 95
    return kinds


def features(text: str | None) -> np.ndarray:
    """Numbers of the n-grams that occur in a text, each once."""
    if not text:
        return np.zeros(0, dtype=np.uint32)
    words = text.lower().encode("utf-8", "surrogatepass").split()
    found = [np.fromiter(map(crc32, words), np.uint64, len(words))]
    kinds = _kinds()[np.frombuffer(text.encode("utf-16-le", "surrogatepass"), dtype="<u2")]
    runs = kinds[np.concatenate([[True], kinds[1:] != kinds[:-1]])].astype(np.uint64)
    repeats = np.fromiter(map(eq, words[1:], words), np.uint64, max(0, len(words) - 1)) + np.uint64(200)
    for view in (runs, repeats):
        grams = view
        for length in (2, 3, 4):
            if len(view) < length:
                break
            grams = grams[:-1] * np.uint64(1_000_003) + view[length - 1 :]
            found.append(grams * np.uint64(2_654_435_761) + np.uint64(length))
    mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((mixed >> np.uint64(46)).astype(np.uint32))


@dataclass
class QualityModel:
    """Weights of the n-grams, and the curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, text: str | None) -> float:
        """How likely a text is good, 0 to 1."""
        return float(learning.logistic(self.slope * self.margin(features(text)) + self.shift))

    def margin(self, of: np.ndarray) -> float:
        return float(self.weights[of].sum()) / max(1.0, len(of)) ** 0.5 + self.bias


def fit(rows: list[tuple[np.ndarray, int]], cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fit the model to feature numbers and labels 0 and 1. One in five rows only calibrates the scores."""
    train = [r for n, r in enumerate(rows) if n % 5]
    rest = [r for n, r in enumerate(rows) if not n % 5]
    counts = np.ones((2, BUCKETS))
    for of, label in train:
        counts[label, of] += 1
    log_ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    labels = np.array([2 * label - 1 for _, label in train])
    scaled = [log_ratio[of] / max(1.0, len(of)) ** 0.5 for of, _ in train]
    weights, bias = _dual_coordinate_descent([of for of, _ in train], scaled, labels, cost, rounds)
    model = QualityModel((weights * log_ratio).astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([model.margin(of) for of, _ in rest])
    model.slope, model.shift = learning.logistic_curve(margins, np.array([label for _, label in rest]))
    return model


def _dual_coordinate_descent(
    indices: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, cost: float, rounds: int
) -> tuple[np.ndarray, float]:
    """Minimise half the squared norm plus hinge loss, one row's multiplier at a time.

    Both classes weigh the same, however rare one is. The bias is a constant feature.
    """
    shares = np.array([max(1, (labels < 0).sum()), max(1, (labels > 0).sum())])
    most = cost * (len(labels) / 2 / shares)[(labels > 0).astype(int)]
    weights, bias = np.zeros(BUCKETS), 0.0
    multipliers = np.zeros(len(labels))
    norms = np.array([v @ v + 1.0 for v in values])
    order = np.random.default_rng(5)
    for _ in range(rounds):
        largest = 0.0
        for i in order.permutation(len(labels)):
            of, x, y = indices[i], values[i], labels[i]
            gradient = y * (weights[of] @ x + bias) - 1
            new = min(max(multipliers[i] - gradient / norms[i], 0.0), most[i])
            step = (new - multipliers[i]) * y
            if step:
                multipliers[i] = new
                weights[of] += step * x
                bias += step
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights, bias


def fit_quality(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", rows: int = 12_000
) -> QualityModel:
    """Learn from the texts that ``labels`` marks 0 or 1, at most about ``rows`` of them, half from each class.

    Rows without a label or a document are passed over. With one class only, or none,
    every text gets the same score: the share of label 1, or 0.5.
    """
    return learning.fit_on_sample(
        documents, labels, id_column, text, label, rows, features, fit, lambda share: QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, learning.logit(share))
    )


def with_quality(documents: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's score, or replace the column of that name; a null text scores like an empty one."""
    return learning.with_score(documents, model, text, name)
