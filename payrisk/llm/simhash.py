"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint holds the majority vote of its word shingles'
hashes, so similar texts differ in few bits. Every pair of fingerprints within the
radius is found exactly, by exclusive-or and bit counts on tiles of fingerprints.

Which tiles have to meet: cut the 64 bits into more blocks than bits may differ,
and two fingerprints within the radius must agree on some of the blocks. Only
fingerprints that do are compared, and tiles whose numbers of set bits differ by
more than the radius are skipped, because such fingerprints cannot be near.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import group_starts, settled, spanning_links, whole_groups
from payrisk.operators.components import connected_components

#: Seed of the shingle hashes.
SEED = 42
#: Rows of one tile; two tiles are compared at once.
TILE = 1024
#: Fingerprints that share the bits of a comparison group, on average at most.
GROUP = 1000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text with fewer words than a shingle counts as one shingle; a text
    without words, or null, has fingerprint zero. Repeated shingles count each
    time, and a bit is set if over half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str, name: str, shingle: int = 4) -> DataFrame:
    """Add the texts' fingerprints as signed longs, which hold the same 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return df.withColumn(name, simhash(F.col(text)))


def as_hex(column: str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.col(column)), 16, "0"))


def _block_masks(blocks: int) -> list[int]:
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    return [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]


def _agreement_masks(count: int, radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within the radius agree on one of them.

    With ``radius + k`` blocks, two such fingerprints agree on at least ``k``. More
    fingerprints need masks with more bits, to keep the groups that agree small.
    """
    for agreed in range(1, 5):
        blocks = _block_masks(radius + agreed)
        bits = agreed * (64 // (radius + agreed))
        if count <= GROUP << bits or agreed == 4:
            return [sum(chosen) for chosen in combinations(blocks, agreed)]
    raise AssertionError


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(prints: DataFrame, name: str, radius: int = 4) -> DataFrame:
    """Links (left, right) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` holds each fingerprint once, stored. The links are a spanning set:
    chains of links join exactly the fingerprints that chains of near pairs join.
    """
    masks = _agreement_masks(prints.count(), radius)
    keyed = prints.select(
        F.col(name).alias("fingerprint"),
        F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "shared"),
    )
    # A group that shares its bits far more often than chance is cut by number of
    # set bits and, if need be, further; each piece meets the pieces it can link to.
    weight = F.bit_count("fingerprint").cast("long")
    sizes = keyed.groupBy("mask", "shared").agg(F.count("*").alias("members"))
    large = sizes.where(F.col("members") > 8 * GROUP).withColumn("cuts", F.ceil(F.col("members") / (8 * GROUP)))
    joined = keyed.join(large.select("mask", "shared", "cuts"), ["mask", "shared"], "left")
    cut = F.pmod(F.xxhash64("fingerprint"), F.col("cuts"))
    piece = weight * F.col("cuts") + cut
    meets = F.when(F.col("cuts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence((weight - radius) * F.col("cuts"), (weight + radius + 1) * F.col("cuts") - 1)
    )
    own = F.when(F.col("cuts").isNull(), F.lit(0).cast("long")).otherwise(piece)
    tasks = joined.select(
        "mask", "shared", own.alias("own"), F.explode(meets).alias("other"), "fingerprint"
    ).select(
        F.xxhash64("mask", "shared", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        "fingerprint",
    )
    dealt = tasks.repartition("task").sortWithinPartitions("task")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["task"]):
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            starts = [*group_starts(table, ["task"]).tolist(), len(prints)]
            found = [near_pairs(np.unique(prints[a:b]), radius) for a, b in zip(starts, starts[1:]) if b - a > 1]
            if found:
                left, right = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["left", "right"])

    return dealt.mapInArrow(compare, "left long, right long").distinct()


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints within ``radius`` bits, tile by tile."""
    weights = np.bitwise_count(prints)
    order = np.argsort(weights, kind="stable")
    prints, weights = prints[order], weights[order].astype(np.int64)
    left, right = [prints[:0]], [prints[:0]]
    for i in range(0, len(prints), TILE):
        a = prints[i : i + TILE]
        heaviest = weights[min(i + TILE, len(prints)) - 1]
        for j in range(i, len(prints), TILE):
            if weights[j] - heaviest > radius:
                break
            b = prints[j : j + TILE]
            near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
            if i == j:
                np.fill_diagonal(near, False)
            links = int(near.sum())
            if not links:
                continue
            if links <= 4 * (len(a) + len(b)):
                x, y = np.nonzero(near)
                left.append(a[x])
                right.append(b[y])
            else:
                both = a if i == j else np.concatenate([a, b])
                if i != j:
                    square = np.zeros((len(both), len(both)), dtype=bool)
                    square[: len(a), len(a) :] = near
                    square[len(a) :, : len(a)] = near.T
                    near = square
                x, y = spanning_links(near)
                left.append(both[x])
                right.append(both[y])
    return np.concatenate(left), np.concatenate(right)


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per document: the id, ``fingerprint`` (a signed long) and
    ``component_id``, the smallest id in its group. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Rows that repeat an id
    each get their row; ids that are null never name a group of documents with ids.
    Extra columns are ignored, and an empty table gives an empty result.
    """
    prints = settled(
        with_fingerprint(documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "text", "fingerprint", shingle).drop("text")
    )
    distinct = settled(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    components = connected_components(near_fingerprints(distinct, "fingerprint", radius), "left", "right")
    linked = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = linked.groupBy("group").agg(F.min("first").alias("component_id"))
    named = settled(linked.join(smallest, "group").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
