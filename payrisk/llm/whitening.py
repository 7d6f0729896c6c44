"""Whitening embeddings from variances alone.

The variance of a sum of two dimensions is the sum of their variances and twice their
covariance. So Spark only adds up squares, of every dimension and of every sum of two,
and the covariances follow as differences. Values are whole numbers, so all sums are
exact. The covariance matrix is then small enough to find its eigenvectors on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers that a task squares at a time, at most about.
VALUES_AT_ONCE = 1 << 17
#: Tasks that add up the sums of all other tasks.
ADDERS = 8
#: Whole numbers below this can be squared and added up in 64 bits.
_SMALL = 1 << 22

#: Sums are written out as text, because they may exceed any number type.
_SUMS = "width int, sums string"


@dataclass
class Whitening:
    """What whitens the vectors of one length.

    ``sums`` are the exact sums of the ``count`` fitted vectors. ``directions`` holds one
    unit eigenvector a row, largest ``variances`` first. ``identity_error`` is the largest
    difference between the covariance of the whitened values and the identity.
    """

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_numbers(vector: Column, steps: int) -> Column:
    """A vector's entries in whole steps of 1/``steps``, rounded down; NULL if an entry is null or not finite."""
    entries = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(entries, lambda x: F.floor(x * steps).cast("long")))


def fit_whitening(rows: DataFrame, vector: str = "embedding", steps: int = 256, components: int = 4) -> dict[int, Whitening]:
    """Learn how to whiten vectors, for each length that occurs.

    Entries count in whole steps of 1/``steps``. Vectors that are equal then are fitted
    once, however often they occur. Null vectors and those with a null or an entry that is
    not finite are passed over, as are empty ones; an empty table gives an empty result.
    """
    steps_of = rows.select(whole_numbers(F.col(vector), steps).alias("x")).where("x IS NOT NULL AND size(x) > 0")
    # A whole number near the mean is as good a centre as the mean: what it is off by is known exactly.
    totals = _added_up(steps_of, None)
    centres = {width: np.array([round(s / sums[0]) for s in sums[1:]], dtype=object) for width, sums in totals.items()}
    centred = _added_up(steps_of.distinct(), centres)
    return {width: _solved(sums, centres[width], components) for width, sums in centred.items()}


def _added_up(vectors: DataFrame, centres: Mapping[int, np.ndarray] | None) -> dict[int, list[int]]:
    """For each length: the number of vectors and the sum of every dimension, and around ``centres`` also all squares.

    Squares are those of every dimension and then of every sum of two dimensions. Each task
    adds up its own rows, and a few tasks add up what all others found.
    """

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, values in by_width(batch["x"]):
                part = values if centres is None else _minus(values, centres[width])
                for at in range(0, len(part), max(1, VALUES_AT_ONCE // width)):
                    sums = _sums_of(part[at : at + max(1, VALUES_AT_ONCE // width)], squares=centres is not None)
                    found[width] = found[width] + sums if width in found else sums
        yield _written(found)

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _written(_read(row for batch in batches for row in batch.to_pylist()))

    parts = vectors.mapInArrow(add_rows, _SUMS).repartition(ADDERS).mapInArrow(add_sums, _SUMS)
    return {width: sums.tolist() for width, sums in _read(parts.collect()).items()}


def _written(sums: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    texts = [" ".join(map(str, numbers)) for numbers in sums.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(texts, pa.string())], ["width", "sums"])


def _read(rows: Iterable[Mapping]) -> dict[int, np.ndarray]:
    """Sums of all rows, by length."""
    found: dict[int, np.ndarray] = {}
    for row in rows:
        sums = np.array([int(s) for s in row["sums"].split()], dtype=object)
        found[row["width"]] = found[row["width"]] + sums if row["width"] in found else sums
    return found


def by_width(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of a column by length: the length, the rows that have it, and a matrix of their values."""
    widths = column.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield int(width), rows, values.reshape(len(rows), int(width))


def _minus(values: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Differences as 64-bit numbers if they are small enough to be squared, else as Python's own, which have no limit."""
    largest = max(int(values.max()), -int(values.min())) + int(max(map(abs, centre)))
    return values - centre.astype(np.int64) if largest < _SMALL else values.astype(object) - centre


def _sums_of(values: np.ndarray, squares: bool) -> np.ndarray:
    """Count, sums and, if asked for, squares of some rows, as whole numbers without limit."""
    sums = [len(values), *values.astype(object).sum(axis=0)]
    if squares:
        sums += (values * values).sum(axis=0).tolist()
        for i in range(values.shape[1] - 1):
            both = values[:, i : i + 1] + values[:, i + 1 :]
            sums += (np.einsum("ij,ij->j", both, both) if both.dtype != object else (both * both).sum(axis=0)).tolist()
    return np.array([int(s) for s in sums], dtype=object)


def _solved(sums: list[int], centre: np.ndarray, components: int) -> Whitening:
    """Covariances from the sums of squares, and their leading eigenvectors."""
    count, width = sums[0], len(centre)
    off, squares = sums[1 : width + 1], sums[width + 1 : 2 * width + 1]
    pairs = iter(sums[2 * width + 1 :])
    # Variances, times the square of the count: whole numbers, so that differences lose nothing.
    own = [count * square - o * o for square, o in zip(squares, off)]
    matrix = np.empty((width, width))
    for i in range(width):
        matrix[i, i] = own[i] / count**2
        for j in range(i + 1, width):
            both = count * next(pairs) - (off[i] + off[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * count**2)
    values, vectors = np.linalg.eigh(matrix)
    kept = np.argsort(-values, kind="stable")[:components]
    variances, directions = values[kept], vectors[:, kept].T
    # What rounding leaves of a dimension without variance is no component.
    variances = np.where(variances > width * np.finfo(float).eps * max(values.max(), 0.0), variances, 0.0)
    whole = variances > 0
    scaled = directions[whole] / np.sqrt(variances[whole])[:, None]
    error = np.abs(scaled @ matrix @ scaled.T - np.eye(len(scaled))).max(initial=0.0)
    return Whitening(count, [o + count * int(c) for o, c in zip(off, centre)], directions, variances, float(np.trace(matrix)), float(error))


def with_whitened(rows: DataFrame, fitted: Mapping[int, Whitening], id_column: str = "vec_id", vector: str = "embedding", steps: int = 256) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 on by falling variance.

    Returns the id, ``component``, ``n`` (vectors fitted), ``deviation`` (exact squared
    distance from the mean, times the square of ``n``; NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``. Where a
    component has no variance, ``whitened`` is NULL. Vectors that ``fit_whitening`` passes
    over have no rows, repeated ids and vectors each have their own, and a null id stays.
    """
    given = rows.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector), steps).alias("x")).where("x IS NOT NULL AND size(x) > 0")
    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sent = rows.sparkSession.sparkContext.broadcast(dict(fitted))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at, values in by_width(batch["x"]):
                known = sent.value[width]
                parts = len(known.variances)
                spread = np.sqrt(np.where(known.variances > 0, known.variances, np.nan))
                distances = _distances(values, known)
                whitened = _from_mean(values, known) @ known.directions.T / spread
                flat = whitened.ravel()
                columns = [
                    batch["id"].take(pa.array(np.repeat(at, parts))),
                    pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(len(flat), known.count, np.int64)),
                    pa.array([d for d in distances for _ in range(parts)], pa.int64()),
                    pa.array(flat, mask=np.isnan(flat)),
                    pa.array(np.tile(known.variances / (known.total_variance or 1.0), len(at))),
                    pa.array(np.full(len(flat), known.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def _from_mean(values: np.ndarray, known: Whitening) -> np.ndarray:
    """Values less the mean, whose whole part is taken off first so that rounding costs nothing."""
    whole = np.array([s // known.count for s in known.sums], dtype=np.float64)
    rest = np.array([s % known.count / known.count for s in known.sums])
    return values.astype(np.float64) - whole - rest


def _distances(values: np.ndarray, known: Whitening) -> list[int | None]:
    """Exact squared distances from the mean, times the square of the count."""
    sums = np.array(known.sums, dtype=object)
    scaled = values * float(known.count)
    rough = ((scaled - sums.astype(np.float64)) ** 2).sum(axis=1)
    if max(np.abs(scaled).max(), rough.max(), *map(abs, known.sums)) < 1 << 62:
        apart = values * known.count - sums.astype(np.int64)
        return (apart * apart).sum(axis=1).tolist()
    exact = ((values.astype(object) * known.count - sums) ** 2).sum(axis=1)
    return [int(d) if d < 1 << 63 else None for d in exact]
