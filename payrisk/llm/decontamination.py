"""Finding benchmark passages in documents, reworded ones included.

Passages are compared in a latent space: a randomised singular value decomposition
of the TF-IDF passages of all documents, computed by Spark in sums over partitions. Every window of every
document is held against every benchmark item by cosine. What comes close is then
checked word by word: a long enough common subsequence, and the item's answer.

Only words that occur in the benchmark can show a leak, so they are the vocabulary.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Everything that separates words, as a table for bytes.translate: ASCII signs become spaces.
_APART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Letters of scripts that do not part words by spaces. Each counts as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Words of a text that are searched at a time.
_STRETCH = 1 << 14
#: Words of a passage when the latent space is learned.
_PASSAGE = 50
#: Tasks that add up the sums of all other tasks.
_ADDERS = 8
#: Benchmark items that are searched for in one go; more are taken in turn.
ITEMS_AT_ONCE = 5_000
#: Each window length is so many times the one before.
_LENGTH_STEP = 1.4


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, without ASCII punctuation, as UTF-8."""
    text = text or ""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", text)
    return text.lower().encode("utf-8", "surrogatepass").translate(_APART).split()


def common_subsequence(a: Sequence[bytes], b: Sequence[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    at: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(a):
        at[word] |= 1 << i
    full = (1 << len(a)) - 1
    open_bits = full
    for word in b:
        matched = open_bits & at.get(word, 0)
        if matched:
            open_bits = ((open_bits + matched) | (open_bits - matched)) & full
    return len(a) - open_bits.bit_count()


@dataclass
class Item:
    """A benchmark passage; the answer is what a model must not learn by heart."""

    key: object
    words: list[bytes]
    answer: list[bytes]


def _answer(text: str, given: str | None) -> list[bytes]:
    """The answer column's words, or else those of the last sentence."""
    if given is not None:
        return words_of(given)
    sentences = [w for s in re.split(r"(?<=[.!?])\s+", text) if (w := words_of(s))]
    return sentences[-1] if sentences else []


@dataclass
class Space:
    """Latent space of passages and where the benchmark items lie in it."""

    word_ids: dict[bytes, int]
    idf: np.ndarray
    basis: np.ndarray
    items: list[Item]
    #: Weight of a word that no item has.
    foreign: float
    #: Shorter items say too little for a cosine and are searched for word by word.
    least_words: int = 8
    #: For each window length: the items it serves and their unit vectors.
    by_length: dict[int, tuple[list[int], np.ndarray]] = field(default_factory=dict)
    #: Short items by their rarest word, each with that word's place in it.
    short: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def place(self) -> None:
        """Work out the items' vectors."""
        self.words = np.vstack([self.basis * self.idf[:, None], np.zeros((1, self.basis.shape[1]))]).astype(np.float32)
        self.squares = np.append(self.idf, self.foreign) ** 2
        lengths: dict[int, list[int]] = defaultdict(list)
        for n, item in enumerate(self.items):
            if len(item.words) < self.least_words:
                ids = [self.word_ids[w] for w in item.words]
                rarest = max(range(len(ids)), key=lambda i: self.idf[ids[i]])
                self.short.setdefault(ids[rarest], []).append((n, rarest))
                continue
            length = 4
            while length < len(item.words):
                length = int(length * _LENGTH_STEP) + 1
            lengths[length].append(n)
        for length, members in sorted(lengths.items()):
            vectors = np.array([self.words[[self.word_ids[w] for w in self.items[n].words]].sum(0) for n in members])
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            self.by_length[length] = members, (vectors / np.maximum(norms, 1e-9)).T
        self.starts_short = np.isin(np.arange(len(self.idf) + 1), list(self.short))

    def leaks(self, text: str | None, cosine: float, overlap: float) -> dict[int, tuple[float, float]]:
        """Items found in a text: item number to cosine and share of its words in order."""
        words = words_of(text)
        # Neighbouring stretches share enough for the longest window and what stands around it.
        shared = 2 * max(self.by_length, default=0) + self.least_words
        found: dict[int, tuple[float, float]] = {}
        for at in range(0, len(words), _STRETCH):
            for item, match in self._leaks(words[at : at + _STRETCH + shared], cosine, overlap).items():
                found[item] = max(match, found.get(item, match))
        return found

    def _leaks(self, words: list[bytes], cosine: float, overlap: float) -> dict[int, tuple[float, float]]:
        ids = np.fromiter(map(self.word_ids.get, words, repeat(len(self.idf))), np.int64, len(words))
        weight = np.concatenate([[0.0], np.cumsum(self.squares[ids])])
        foreign = np.concatenate([[0.0], np.cumsum(np.where(ids == len(self.idf), self.squares[-1], 0.0))])
        found: dict[int, tuple[float, float]] = {}
        for at in np.flatnonzero(self.starts_short[ids]).tolist() if self.short else ():
            for n, place in self.short[int(ids[at])]:
                if at >= place and words[at - place : at - place + len(self.items[n].words)] == self.items[n].words:
                    found[n] = 1.0, 1.0
        sums = None
        for length, (members, vectors) in self.by_length.items():
            starts = np.arange(0, max(1, len(words) - length // 2), max(1, length // 4))
            ends = np.minimum(starts + length, len(words))
            # A window's cosine with an item is at most the root of its share of benchmark words.
            known = 1 - (foreign[ends] - foreign[starts]) / (weight[ends] - weight[starts])
            hopeful = known >= cosine**2
            if not hopeful.any():
                continue
            if sums is None:
                # Words that no item has add nothing, so sums run over the others only.
                own = ids < len(self.idf)
                before = np.concatenate([[0], np.cumsum(own)])
                sums = np.zeros((before[-1] + 1, self.words.shape[1]), dtype=np.float32)
                np.cumsum(self.words.take(ids[own], axis=0), axis=0, out=sums[1:])
            starts, ends = starts[hopeful], ends[hopeful]
            windows = sums[before[ends]] - sums[before[starts]]
            windows *= (np.sqrt(known[hopeful]) / np.maximum(np.linalg.norm(windows, axis=1), 1e-9))[:, None]
            near = windows @ vectors
            for column in np.flatnonzero(near.max(axis=0) >= cosine):
                item = self.items[members[column]]
                # The closest windows come first; the first that passes settles the item.
                candidates = np.flatnonzero(near[:, column] >= cosine)
                for row in candidates[np.argsort(-near[candidates, column], kind="stable")]:
                    begin = max(0, int(starts[row]) - length // 2)
                    passage = words[begin : int(starts[row]) + length + length // 2]
                    there = set(passage)
                    # No more words can be in order than are there at all.
                    if sum(map(there.__contains__, item.words)) / len(item.words) < overlap or not _has_answer(item.answer, there):
                        continue
                    share = common_subsequence(item.words, passage) / len(item.words)
                    if share >= overlap:
                        found[members[column]] = float(near[row, column]), share
                        break
        return found


def _has_answer(answer: Sequence[bytes], there: set[bytes]) -> bool:
    """At least half of the answer's words are among those of the passage; no answer counts as found."""
    return 2 * sum(w in there for w in answer) >= len(answer)


def _together(texts: Iterable[str | None], word_ids: dict[bytes, int], test: np.ndarray) -> np.ndarray:
    """What some texts say about the words of the vocabulary, one row for each word.

    The first column counts the texts that have the word. The others are the product of
    ``test`` and the matrix that says how often two words occur in the same passage, each
    passage weighing as much as any other. That matrix itself is never formed.
    """
    out = np.zeros((len(word_ids), test.shape[1] + 1))
    for text in texts:
        words = words_of(text)
        there = [np.empty(0, np.int64)]
        for start in range(0, len(words), _STRETCH):
            ids = np.fromiter(map(word_ids.get, words[start : start + _STRETCH], repeat(-1)), np.int64)
            at = np.flatnonzero(ids >= 0)
            own, places = np.unique(ids[at], return_inverse=True)
            passages = -(-len(ids) // _PASSAGE)
            # How often each passage has each word.
            counts = np.bincount(at // _PASSAGE * len(own) + places, minlength=passages * len(own)).reshape(passages, len(own)).astype(np.float32)
            sums = counts @ test[own] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            out[own, 1:] += counts.T @ sums
            there.append(own)
        out[there[1] if len(there) == 2 else np.unique(np.concatenate(there)), 0] += 1
    return out


def _corpus_sums(documents: DataFrame, word_ids: dict[bytes, int], test: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and ``_together`` of all of them. Each task adds up its own, and a few tasks add up those sums."""
    sent = documents.sparkSession.sparkContext.broadcast((word_ids, test))
    shape = len(word_ids), test.shape[1] + 1

    def written(rows: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([rows], pa.int64()), pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["rows", "sums"])

    def add_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = 0

        def texts() -> Iterator[str | None]:
            nonlocal rows
            for batch in batches:
                rows += batch.num_rows
                yield from (text.as_py() for text in batch["text"])

        sums = _together(texts(), *sent.value)
        if rows:
            yield written(rows, sums)

    def read(parts: Iterable[tuple[int, bytes]]) -> tuple[int, np.ndarray]:
        rows, total = 0, np.zeros(shape)
        for some, sums in parts:
            rows += some
            total += np.frombuffer(sums, np.float32).reshape(shape)
        return rows, total

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield written(*read((rows.as_py(), sums.as_py()) for batch in batches for rows, sums in zip(batch["rows"], batch["sums"])))

    kind = "rows long, sums binary"
    return read(documents.select("text").mapInArrow(add_texts, kind).repartition(_ADDERS).mapInArrow(add_sums, kind).collect())


def _latent_basis(test: np.ndarray, product: np.ndarray, idf: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix.

    ``product`` is that of ``test`` and the words' common occurrences. Nystrom's method
    finds the leading eigenvectors of a symmetric matrix from one such product.
    """
    core = test.T @ product
    values, rotation = np.linalg.eigh((core + core.T) / 2)
    sound = values > 1e-6 * max(values.max(), 1e-300)
    roots = (product * idf[:, None]) @ (rotation[:, sound] / np.sqrt(values[sound]))
    return np.linalg.svd(roots, full_matrices=False)[0][:, :rank]


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    answer: str | None = None,
    cosine: float = 0.45,
    overlap: float = 0.6,
    rank: int = 96,
    least_words: int = 8,
) -> DataFrame:
    """Benchmark items that occur in documents, word for word or reworded.

    Returns one row per document and item found: both ids, ``cosine`` in the latent
    space and ``overlap``, the share of the item's words that the passage has in the
    same order. An item counts as found from ``cosine`` and ``overlap`` on, if half of
    its answer's words are there as well; the answer is column ``answer`` or else the
    last sentence.

    Document frequencies and the latent space are learned from all documents and items,
    and the search covers every window of every document. Items of under ``least_words``
    words are found word for word only. Scripts without spaces count each letter as a word. Null and empty texts hold no items. Rows that repeat
    an id are searched one by one, and an item that repeats is reported for each of
    its ids. Empty tables give an empty result; extra columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kinds = rows.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, cosine double, overlap double"
    items = benchmark.select(
        F.col(item_column).alias("key"), F.col(item_text).alias("text"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer")
    ).where("text IS NOT NULL")
    found = None
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        of_block = F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block
        wanted = [Item(r["key"], words_of(r["text"]), _answer(r["text"], r["answer"])) for r in items.where(of_block).collect()]
        wanted = [item for item in wanted if item.words]
        if not wanted:
            continue
        part = _search(spark, rows, wanted, schema, cosine, overlap, rank, least_words)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], schema)
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def _search(spark, rows: DataFrame, items: list[Item], schema: str, cosine: float, overlap: float, rank: int, least_words: int) -> DataFrame:
    word_ids = {w: n for n, w in enumerate(sorted({w for item in items for w in item.words}))}
    # Any matrix will do as a test; one that favours rare words, as the weights do, brings out more of what counts.
    common = np.bincount([word_ids[w] for item in items for w in set(item.words)], minlength=len(word_ids))
    test = np.random.default_rng(7).standard_normal((len(word_ids), min(len(word_ids), rank + 16)))
    test = (test * (np.log((len(items) + 1) / (common + 1)) + 0.1)[:, None]).astype(np.float32)
    total, sums = _corpus_sums(rows, word_ids, test)
    seen = sums[:, 0]
    idf = np.log((total + 1) / (seen + 1)) + 0.1
    product = (sums + _together([b" ".join(item.words).decode("utf-8", "surrogatepass") for item in items], word_ids, test))[:, 1:]
    # Other words weigh as much as the mean benchmark word, or else ever more windows would fail as the corpus grows.
    foreign = float(idf[seen > 0].mean()) if seen.any() else float(idf.mean())
    space = Space(word_ids, idf, _latent_basis(test, product, idf, rank), items, foreign, least_words)
    space.place()
    sent = spark.sparkContext.broadcast(space)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            taken, keys, near, shares = [], [], [], []
            for row, value in enumerate(batch["text"]):
                for number, (close, share) in known.leaks(value.as_py(), cosine, overlap).items():
                    taken.append(row)
                    keys.append(known.items[number].key)
                    near.append(close)
                    shares.append(share)
            if taken:
                yield pa.RecordBatch.from_pydict(
                    {"id": batch["id"].take(pa.array(taken, pa.int64())), "item": keys, "cosine": near, "overlap": shares}
                )

    return rows.mapInArrow(search, schema)
