"""Packing tokenized documents into training sequences of one length.

Only a histogram of piece lengths reaches Spark's driver. Best fit is planned over its
counts, and the pieces then take the planned places by their rank within their length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import numbered

#: Rank file of the default vocabulary, in the tokenizer folder.
RANKS = "byte_bpe_50k.tiktoken"
#: How that vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids each Python worker remembers.
REMEMBERED_WORDS = 400_000


class WordIds(dict):
    """Token ids of a space and the word after it, as little-endian 32-bit numbers."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
        )

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < REMEMBERED_WORDS and len(word) < 40:
            self[word] = ids
        return ids

    #: A space before other white space belongs to a run that must stay whole.
    joined_space = re.compile(r" \s")

    def text_ids(self, text: str) -> bytes:
        """Ids of a whole text. A space before a word always begins a token, so words are looked up alone."""
        if self.joined_space.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def token_pieces(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (binary, little-endian 32-bit). A cut
    document's first piece takes the odd rest; all others are full. Null and empty texts
    give one piece that holds only ``end_id``. The vocabulary is read once, from
    ``tokenizer_dir`` or else the folder in ``TOKENIZER_DIR``, and sent to the tasks.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                taken, piece, start, length, ids = [], [], [], [], []
                for row, value in enumerate(part["text"]):
                    of = words.text_ids(value.as_py()) + end
                    cuts = [0, *range((len(of) // 4 - 1) % capacity + 1, len(of) // 4 + 1, capacity)]
                    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        taken.append(row)
                        piece.append(number)
                        start.append(a)
                        length.append(b - a)
                        ids.append(of[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(taken, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"],
                )

    pieces = rows.mapInArrow(tokenize, f"id {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_column)


class Places(NamedTuple):
    """Places for ``count`` pieces of one length, from ``rank`` on: one in each sequence from ``sequence_id`` on."""

    length: int
    rank: int
    count: int
    sequence_id: int
    offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Places]:
    """Best fit, longest first, over counts of lengths instead of single pieces.

    Sequences with the same room are handled together, so the plan has a bounded
    number of rows (at most about capacity squared over two, usually thousands),
    however many pieces there are.
    """
    plan: list[Places] = []
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} does not fit a sequence of {capacity}")
        rank, left = 0, counts[length]
        while left:
            fitting = next((r for r in range(length, capacity) if room[r]), None)
            if fitting is None:
                # New sequences take as many pieces of this length as fit.
                each = min(capacity // length, left)
                count = left // each
                for n in range(each):
                    plan.append(Places(length, rank, count, opened, n * length))
                    rank += count
                left -= each * count
                room[capacity - each * length].append((opened, count))
                opened += count
                continue
            first, size = room[fitting].pop()
            count = min(size, left)
            plan.append(Places(length, rank, count, first, capacity - fitting))
            if count < size:
                room[fitting].append((first + count, size - count))
            room[fitting - length].append((first, count))
            rank += count
            left -= count
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs a column ``length`` and must be stored (see ``common.settled``).
    All its columns are kept, but for given ones of these two names. An empty table gives
    an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan_best_fit(counts, capacity) or [Places(0, 0, 0, 0, 0)]
    plan = pieces.sparkSession.createDataFrame(
        places, "_length long, _rank long, _count long, sequence_id long, _offset long"
    )
    ranked = numbered(pieces.drop("sequence_id", "offset"), ["length"], "_own_rank")
    taken = (F.col("length") == F.col("_length")) & (F.col("_own_rank") >= F.col("_rank")) & (
        F.col("_own_rank") < F.col("_rank") + F.col("_count")
    )
    # The plan's size is bounded by the capacity alone, so it may go to every task.
    sequence = F.col("sequence_id") + F.col("_own_rank") - F.col("_rank")
    return ranked.join(F.broadcast(plan), taken).select(
        *ranked.drop("_own_rank").columns, sequence.alias("sequence_id"), F.col("_offset").alias("offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences' ids, one row for each, from pieces that still carry ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b"").cast("binary"), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))
