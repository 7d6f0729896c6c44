"""What the text classifiers share: drawing a bounded sample, fitting in one task, scoring."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Protocol, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import spread


class Scorer(Protocol):
    def score(self, text: str | None) -> float: ...


M = TypeVar("M", bound=Scorer)


def logistic(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def logit(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def logistic_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and shift of the logistic curve that best turns margins into label shares (Platt's method)."""
    positive, negative = (labels == 1).sum(), (labels == 0).sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    curve = np.array([1.0, 0.0])
    for _ in range(steps):
        p = logistic(x @ curve)
        curvature = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, x.T @ (p - target) + 1e-3 * (curve - [1.0, 0.0]))
        curve = curve - step * min(1.0, 5.0 / max(float(np.abs(step).max()), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str,
    text: str,
    label: str,
    rows: int,
    features: Callable[[str | None], np.ndarray],
    fit: Callable[[list[tuple[np.ndarray, int]]], M],
    constant: Callable[[float], M],
) -> M:
    """Fit a model in one Spark task, to features of at most about ``rows`` labelled texts.

    Each class gives up to half of them, drawn by id. Only the drawn labels go to the
    tasks that read the texts, so no text is moved but theirs. If a class is missing, the
    result is ``constant(share of label 1)``.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return constant(counts.get(1, 0) / sum(counts.values()) if counts else 0.5)
    share = F.when(F.col("label") == 1, rows / 2 / counts[1]).otherwise(rows / 2 / counts[0])

    @F.pandas_udf("binary")
    def numbers(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())

    def fit_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if sum(map(len, parts)) == 0:
            return
        drawn = pd.concat(parts).sort_values("place")
        model = fit([(np.frombuffer(f, np.uint32), y) for f, y in zip(drawn["features"], drawn["label"])])
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    drawn = texts.join(F.broadcast(known.where(spread(3, "id") < share)), "id")
    sample = drawn.select(F.xxhash64(F.lit(4), "id").alias("place"), "label", numbers("text").alias("features"))
    fitted = sample.repartition(1).mapInPandas(fit_all, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else constant(0.5)


def with_score(documents: DataFrame, model: Scorer, text: str, name: str) -> DataFrame:
    """Add the model's score of each text; the model's size is fixed, whatever it was fitted on."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in texts], dtype=float)

    return documents.withColumn(name, scored(F.col(text)))
