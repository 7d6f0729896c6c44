"""Helpers that the training-data operators share.

Nothing here gathers a table on Spark's driver: row numbers and groups are worked out
by Spark in bounded pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.sources.sinks import checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """The same rows, stored in the session's shared checkpoint folder.

    Later steps read the stored rows: nothing is computed twice, and the loss of
    an executor costs only the tasks it was running.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row, 0 to ``folds`` - 1, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def spread(seed: int, *columns: str) -> Column:
    """A repeatable number in [0, 1) for each row, for drawing samples by row content."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) / float(1 << 30)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that no group of equal ``keys`` is cut.

    The input must be sorted by ``keys`` within its partition. Each table holds
    one or more whole groups, so memory is bounded by a batch plus one group.
    """
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        starts = group_starts(table, keys)
        if held and _same_key(held[-1], table, keys):
            if len(starts) == 1:
                held.append(table)
                continue
            yield pa.concat_tables([*held, table.slice(0, starts[1])])
            held, rest = [], table.slice(starts[1])
        else:
            if held:
                yield pa.concat_tables(held)
            held, rest = [], table
        last = int(group_starts(rest, keys)[-1])
        if last:
            yield rest.slice(0, last)
        held = [rest.slice(last)]
    if held:
        yield pa.concat_tables(held)


def _same_key(before: pa.Table, after: pa.Table, keys: Sequence[str]) -> bool:
    return all(before[k][-1] == after[k][0] for k in keys)


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Positions at which a new group of equal ``keys`` begins; keys are numbers without nulls."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect the same rows as a square, symmetric matrix of links.

    A group in which everything is linked with everything gives one link less
    than it has rows, never all its pairs.
    """
    waiting = linked.any(axis=1)
    left, right = [], []
    for root in np.flatnonzero(waiting):
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = [int(root)]
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & waiting)
            waiting[found] = False
            left.append(np.full(len(found), at))
            right.append(found)
            reached.extend(found.tolist())
    if not left:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(left), np.concatenate(right)


#: Rows of a group that one task numbers at a time, at most about.
NUMBERED_AT_ONCE = 20_000


def numbered(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    ``df`` must be stored (see ``settled``), so that its rows keep their places.
    A group of any size is numbered in pieces, which spread over all tasks: pieces are
    counted first, and each piece starts where the ones before it end.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = max(tasks, df.count() // NUMBERED_AT_ONCE)
    placed = df.withColumn("_place", F.monotonically_increasing_id()).withColumn(
        "_piece", F.pmod(F.xxhash64("_place"), F.lit(pieces))
    )
    sizes = placed.groupBy(*keys, "_piece").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_piece", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys, "_piece").orderBy("_place")) - 1
    rows = placed.withColumn("_within", within)
    same = rows["_piece"] == starts["_piece"]
    for key in keys:
        same &= rows[key].eqNullSafe(starts[key])
    return rows.join(starts, same).select(
        *[rows[c] for c in df.columns], (rows["_within"] + starts["_start"]).cast("long").alias(name)
    )
