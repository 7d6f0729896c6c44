"""The trie of conversation beginnings: what conversations share from their first turn on.

Conversations are sorted by their turns, so those that begin alike lie together. How many
turns each has in common with the one before it then says everything: a prefix belongs to
the interval around one of its conversations in which no such number falls below the
prefix's length. Each prefix finds both ends of its interval by itself, by binary search
over a sparse table of range minima.

Spark sorts and cuts the conversations into blocks. Every block finds its own intervals.
Only prefixes at the edge of a block can reach into others, and their parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import settled

#: Conversations in a block, at most about.
BLOCK = 20_000
#: Bytes that stand for a turn.
TURN_BYTES = 16
#: What separates words in a text.
WORD = r"[^\x20\x09-\x0D]+"

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = "key binary, parent_key binary, block long, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", ends binary"
_MERGED = "key binary, parent_key binary, conv_id long, depth long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", ends_sha256 string"


class RangeMinimum:
    """Minima of every run of 1, 2, 4, ... numbers, to search for the end of a run that stays high."""

    def __init__(self, numbers: np.ndarray):
        self.levels = [numbers]
        while (step := 1 << (len(self.levels) - 1)) * 2 <= len(numbers):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def first(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest place p such that the numbers from p + 1 to ``at`` are all ``least`` or more."""
        at = at.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            start = at - (1 << level) + 1
            good = (start >= 0) & (self.levels[level][np.maximum(start, 0)] >= least)
            at[good] -= 1 << level
        return at

    def last(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The largest place p such that the numbers from ``at`` + 1 to p are all ``least`` or more."""
        at = at.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            minima = self.levels[level]
            good = (at + 1 < len(minima)) & (minima[np.minimum(at + 1, len(minima) - 1)] >= least)
            at[good] += 1 << level
        return at


@dataclass
class Block:
    """Consecutive conversations in order, and how many turns the edges share with the next blocks; -1 if there is none."""

    number: int
    ids: np.ndarray
    paths: list[bytes]
    words: np.ndarray
    shared_before: int = -1
    shared_after: int = -1


def turns_in_common(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    length = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a[:length], np.uint8) != np.frombuffer(b[:length], np.uint8))
    return int(differ[0] if len(differ) else length) // TURN_BYTES


def _shared_turns(paths: list[bytes], lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Turns that each conversation shares with the one before it; -1 for the first."""
    turns = np.frombuffer(b"".join(paths), dtype="<u8").reshape(-1, TURN_BYTES // 8)
    shared = np.zeros(len(paths), dtype=np.int64)
    both = np.minimum(lengths[1:], lengths[:-1])
    going, depth = np.flatnonzero(both > 0) + 1, 0
    while len(going):
        going = going[(turns[starts[going] + depth] == turns[starts[going - 1] + depth]).all(axis=1)]
        depth += 1
        shared[going] = depth
        going = going[both[going - 1] > depth]
    shared[0] = -1
    return shared


def trie_of(block: Block) -> pa.RecordBatch:
    """Every prefix of a block's conversations, with what the block adds to it.

    Prefixes that may reach into other blocks have a key, by which their parts meet.
    """
    rows = len(block.ids)
    lengths = np.array([len(p) // TURN_BYTES for p in block.paths], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    inner = _shared_turns(block.paths, lengths, starts)
    minima = RangeMinimum(inner)

    # Where a prefix ends or branches, a conversation ends there or differs there from the one before it.
    at = np.concatenate([np.arange(rows), np.arange(1, rows)])
    depth = np.concatenate([lengths, inner[1:]])
    first, last = minima.first(at, depth), minima.last(at, depth)
    _, once = np.unique(np.stack([first, depth]), axis=1, return_index=True)
    first, last, depth = first[once], last[once], depth[once]
    # The prefixes between such a place and the one above it have the same conversations.
    above = np.maximum(inner[first], np.where(last + 1 < rows, inner[np.minimum(last + 1, rows - 1)], -1))
    chain = depth - above
    first, last = np.repeat(first, chain), np.repeat(last, chain)
    depth = np.repeat(depth, chain) - (np.repeat(np.cumsum(chain), chain) - np.arange(chain.sum()) - 1)

    # Sums along the turns of a conversation and along the conversations.
    per_turn = np.concatenate([[0], np.cumsum(block.words)])
    spoken = per_turn[starts + lengths] - per_turn[starts]
    shared = inner.copy()
    shared[0] = block.shared_before
    after = np.append(inner[1:], block.shared_after)
    new = spoken - (per_turn[starts + np.maximum(shared, 0)] - per_turn[starts])
    all_spoken, all_new, all_leaves = (np.concatenate([[0], np.cumsum(n)]) for n in (spoken, new, after < lengths))

    members = last - first + 1
    earlier = per_turn[starts[first] + np.maximum(depth - 1, 0)] - per_turn[starts[first]]
    begins = (first > 0) | (depth > block.shared_before)
    # A conversation that begins this prefix may also begin the ones above, which are not part of it.
    new_words = all_new[last + 1] - all_new[first] - np.where(begins, new[first] - (spoken[first] - earlier), 0)
    saved = all_spoken[last + 1] - all_spoken[first] - members * earlier - new_words

    places = first * (lengths.max() + 2) + depth
    order = np.argsort(places)
    parent_first = minima.first(first, depth - 1)
    parent = order[np.searchsorted(places[order], parent_first * (lengths.max() + 2) + depth - 1).clip(0, len(order) - 1)]
    parent[depth == 0] = -1
    children = np.bincount(parent[begins & (depth > 0)], minlength=len(depth))
    smallest = _smallest(block.ids, first, last)

    reaching = ((first == 0) & (depth <= block.shared_before)) | ((last == rows - 1) & (depth <= block.shared_after))
    keys = [hashlib.blake2b(block.paths[f][: d * TURN_BYTES], digest_size=16).digest() if o else None for f, d, o in zip(first.tolist(), depth.tolist(), reaching.tolist())]
    # Conversations that end with a prefix are alike and come first in its interval.
    runs = np.flatnonzero((inner != lengths) | (np.concatenate([[-1], lengths[:-1]]) != lengths))
    stops = np.append(runs, rows)[np.searchsorted(runs, first, side="right")]
    ends = []
    for start, stop, whole, reaches in zip(first.tolist(), stops.tolist(), (lengths[first] == depth).tolist(), reaching.tolist()):
        text = ",".join(map(str, block.ids[start:stop].tolist())).encode() if whole else b""
        ends.append(text if reaches else hashlib.sha256(text).digest())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys, pa.binary()),
            pa.array([keys[p] if p >= 0 else None for p in parent.tolist()], pa.binary()),
            pa.array(np.full(len(depth), block.number, np.int64)),
            pa.array(smallest),
            pa.array(depth),
            pa.array(smallest[parent], mask=depth == 0),
            *[pa.array(c.astype(np.int64)) for c in (members, children, all_leaves[last + 1] - all_leaves[first], saved)],
            pa.array(ends, pa.binary()),
        ],
        ["key", "parent_key", "block", "conv_id", "depth", "parent_conv_id", *_COUNTS, "ends"],
    )


def _smallest(ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest id of each interval, from two overlapping runs of the sparse table."""
    levels = RangeMinimum(ids).levels
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    out = np.empty(len(first), dtype=np.int64)
    for n in np.unique(level):
        rows = level == n
        out[rows] = np.minimum(levels[n][first[rows]], levels[n][last[rows] - (1 << int(n)) + 1])
    return out


def conversation_trie(conversations: DataFrame, id_column: str = "conv_id", turns: str = "turns", block: int = BLOCK) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    ``turns`` is an array of structs with ``role`` and ``text``; null ones are empty, and a
    null array is a conversation without turns. Ids are whole numbers; rows that repeat an
    id count as conversations of their own, and those without an id are passed over.
    Other columns are ignored. An empty table gives an empty result.

    A beginning of ``depth`` turns is named by ``conv_id``, the smallest id among its
    ``n_convs`` conversations; ``parent_conv_id`` names the beginning that is one turn
    shorter. ``n_children`` are one turn longer, and ``n_leaves`` of those that continue it
    end without a longer one. ``saved_tokens`` counts the words that need not be read again
    when each beginning from this one on is read once. ``ends_sha256`` is the digest of the
    ids that end here, in order and joined by commas.

    A conversation's turns meet in one task, 20 bytes for each; their texts do not.
    """
    said = F.transform(F.coalesce(turns, F.array().cast(conversations.schema[turns].dataType)), _turn)
    rows = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(said, lambda t: t["digest"]), "")).alias("path"),
        F.transform(said, lambda t: t["words"]).alias("words"),
    )
    rows = settled(rows)
    ordered = settled(rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    ordered = ordered.withColumn("part", F.spark_partition_id())
    parts = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = sorted(parts.collect(), key=lambda r: r["part"])
    shared = [turns_in_common(bytes(a["last"]), bytes(b["first"])) for a, b in zip(edges, edges[1:])]
    known = {r["part"]: sides for r, sides in zip(edges, zip([-1, *shared], [*shared, -1]))}

    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(trie_of, _blocks(batches, known, block))

    nodes = settled(ordered.mapInArrow(intervals, _NODES))
    merged = settled(_merged(nodes.where("key IS NOT NULL")))
    closed = nodes.where("key IS NULL").select(
        "parent_key", "conv_id", "depth", "parent_conv_id", *_COUNTS, F.lower(F.hex("ends")).alias("ends_sha256")
    )
    reaching = merged.select("parent_key", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *_COUNTS, "ends_sha256")
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    inside = closed.where("parent_key IS NULL").drop("parent_key")
    found = closed.where("parent_key IS NOT NULL").unionByName(reaching).join(names, "parent_key", "left")
    result = inside.unionByName(found.withColumn("parent_conv_id", F.col("parent")).drop("parent_key", "parent"))
    return result.select("conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256")


def _turn(said: Column) -> Column:
    """What stands for a turn: a digest of role and text, and the words of the text."""
    role, text = (F.coalesce(said[c], F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.struct(digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))


def _blocks(batches: Iterator[pa.RecordBatch], known: dict[int, tuple[int, int]], size: int) -> Iterator[Block]:
    """Cut a sorted partition into blocks; each is given out once the next one's first conversation is known."""
    waiting, number = None, 0
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            piece = batch.slice(at, size)
            part, words = piece["part"][0].as_py(), piece["words"].flatten().to_numpy(zero_copy_only=False)
            block = Block((part << 32) + number, piece["conv_id"].to_numpy(), piece["path"].to_pylist(), words.astype(np.int64), *known[part])
            if waiting:
                block.shared_before = waiting.shared_after = turns_in_common(waiting.paths[-1], block.paths[0])
                yield waiting
            waiting, number = block, number + 1
    if waiting:
        yield waiting


def _merged(parts: DataFrame) -> DataFrame:
    """Add up the parts of prefixes that several blocks hold; a prefix has one part in each block."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total, digest = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if key is not None:
                        yield finished(total, digest)
                    key, total, digest, some = row["key"], row, hashlib.sha256(row["ends"]), bool(row["ends"])
                    continue
                total["conv_id"] = min(total["conv_id"], row["conv_id"])
                for count in _COUNTS:
                    total[count] += row[count]
                if row["ends"]:
                    digest.update(b"," * some + row["ends"])
                    some = True
        if key is not None:
            yield finished(total, digest)

    def finished(total: dict, digest) -> pa.RecordBatch:
        names = ("key", "parent_key", "conv_id", "depth", *_COUNTS)
        return pa.RecordBatch.from_pylist([{n: total[n] for n in names} | {"ends_sha256": digest.hexdigest()}], schema=_MERGED_TYPES)

    return parts.repartition("key").sortWithinPartitions("key", "block").mapInArrow(add_up, _MERGED)


_MERGED_TYPES = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64())]
    + [(c, pa.int64()) for c in _COUNTS]
    + [("ends_sha256", pa.string())]
)
