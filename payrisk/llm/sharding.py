"""Shards of near-equal size whose documents have like metadata, by a k-d tree.

All documents form one cell. A cell is split at the weighted median of its widest
dimension, with bytes as weights, until every cell holds one shard's share. Medians are
found by Spark in histograms that are refined around the median, so the driver only
sees a bounded number of sums.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import numbered, settled

#: Bits of a position on one dimension, and bits that one histogram tells apart.
POSITION_BITS, HISTOGRAM_BITS = 60, 12
#: Lowest bits of a position, which part the rows of a group.
KEY_BITS = 12
#: A median is close enough once its bin holds this share of a cell's bytes.
CLOSE = 5e-4
#: A boundary runs beside a group of equal rows unless that puts a shard off by this share of its size.
GROUP_CLOSE = 0.05


@dataclass(frozen=True)
class Cell:
    """A leaf of the tree so far: it will be cut into ``shards`` shards, numbered from ``first`` on."""

    first: int
    shards: int

    def halves(self) -> tuple[Cell, Cell]:
        half = self.shards // 2
        return Cell(self.first, half), Cell(self.first + half, self.shards - half)


def assign_shards(documents: DataFrame, size: str, dimensions: Mapping[str, Column], group: Column, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, gapless in each shard).

    ``size`` is the column whose sums are to be near equal. ``dimensions`` are numeric
    metadata; nulls count as the smallest value. Rows with the same value are ordered
    by ``group`` and then ``key``: rows of one group stay together if they agree on all
    dimensions, unless the group is so large that a boundary has to run through it. All
    columns are kept, but for given ones named ``shard`` or ``slot``. With fewer rows than shards, some shards are empty.
    """
    names = list(dimensions)
    documents = documents.drop("shard", "slot")
    rows = documents.select(
        "*",
        *[c.cast("double").alias(f"_value_{n}") for n, c in dimensions.items()],
        F.pmod(F.xxhash64(group), F.lit(1 << 28)).alias("_group"),
        F.pmod(F.xxhash64(key), F.lit(1 << 12)).alias("_key"),
        F.lit(0).alias("_cell"),
    )
    rows = settled(rows)
    limits = rows.agg(*[f(f"_value_{n}").alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    # A position: 20 bits for the value, scaled to the whole range, 28 for the group, 12 for the key.
    for n in names:
        low, high = limits[f"min_{n}"] or 0.0, limits[f"max_{n}"] or 0.0
        scaled = (F.col(f"_value_{n}") - low) / ((high - low) or 1.0) * ((1 << 20) - 1)
        place = F.coalesce(scaled.cast("long"), F.lit(0)) * (1 << 40) + F.col("_group") * (1 << 12) + F.col("_key")
        rows = rows.withColumn(f"_at_{n}", place)
    rows = rows.select(*documents.columns, "_cell", *[f"_at_{n}" for n in names])
    cells = [Cell(0, shards)]
    while large := [c for c in cells if c.shards > 1]:
        rows = settled(_split(rows, size, [f"_at_{n}" for n in names], large))
        cells = [half for c in large for half in c.halves()]
    return numbered(rows.select(*documents.columns, F.col("_cell").alias("shard")), ["shard"], "slot")


def _split(rows: DataFrame, size: str, axes: list[str], cells: list[Cell]) -> DataFrame:
    """Split each cell at the weighted median of its widest dimension."""
    widths = rows.groupBy("_cell").agg(F.sum(size).alias("total"), *[(F.max(a) - F.min(a)).alias(a) for a in axes])
    known = {r["_cell"]: r for r in widths.collect()}
    cells = [c for c in cells if c.first in known]
    axis = {c.first: max(axes, key=lambda a: known[c.first][a]) for c in cells}
    at = F.lit(None).cast("long")
    for first, name in axis.items():
        at = F.when(F.col("_cell") == first, F.col(name)).otherwise(at)
    boundary = _medians(
        rows.select("_cell", at.alias("at"), F.col(size).alias("size")),
        {c.first: (known[c.first]["total"], known[c.first]["total"] * (c.shards // 2) / c.shards) for c in cells},
        {c.first: GROUP_CLOSE * known[c.first]["total"] / c.shards for c in cells},
    )
    moved = F.col("_cell")
    for c in cells:
        above = (F.col("_cell") == c.first) & (F.col(axis[c.first]) >= boundary[c.first])
        moved = F.when(above, F.lit(c.halves()[1].first)).otherwise(moved)
    return rows.withColumn("_cell", moved)


def _medians(rows: DataFrame, cells: dict[int, tuple[int, float]], group_close: dict[int, float]) -> dict[int, int]:
    """For each cell, given as its total and the size wanted below: the position that parts them.

    A group is cut only if either side would else be off by more than ``group_close``.

    Each round sums a histogram of the bin in which the median lies, so a round brings
    at most 4096 sums for each cell to the driver.
    """
    found, searching = dict.fromkeys(cells, 0), {c: below for c, (_, below) in cells.items()}
    for shift in range(POSITION_BITS - HISTOGRAM_BITS, -1, -HISTOGRAM_BITS):
        inside = F.lit(False)
        for c in searching:
            last = found[c] + (1 << (shift + HISTOGRAM_BITS)) - 1
            inside |= (F.col("_cell") == c) & F.col("at").between(found[c], last)
        bins = rows.where(inside).groupBy("_cell", F.shiftright("at", shift).alias("bin")).agg(F.sum("size").alias("size")).collect()
        for c in list(searching):
            for number, total in sorted((r["bin"], r["size"]) for r in bins if r["_cell"] == c):
                found[c] = number << shift
                if total > searching[c]:
                    break
                searching[c] -= total
            whole_group = shift == KEY_BITS and min(searching[c], total - searching[c]) <= group_close[c]
            if total <= CLOSE * cells[c][0] or whole_group or not shift:
                # The bin goes to the side that this leaves closer to its size.
                if searching[c] > total / 2:
                    found[c] += 1 << shift
                del searching[c]
        if not searching:
            break
    return found
