"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector is the product of its
letters' vectors, each rolled by its place; a text's vector is the sum over its n-grams.
A language's profile is the sum of its documents' unit vectors, and a document gets the
language whose profile has the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import spread

#: Language of a text without a letter.
UNDETERMINED = "und"
#: Length of the vectors.
DIMENSIONS = 1024
#: Letters are told apart by this many numbers; 0 stands for everything between words.
LETTERS = 64


@cache
def _letter_numbers() -> np.ndarray:
    """Number of each code point: a-z have their own, other letters share the rest, non-letters are 0."""
    numbers = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            numbers[code] = 1 + code - 97 if "a" <= letter <= "z" else 27 + code % (LETTERS - 27)
    return numbers


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Products of the vectors of two letters in first and second place; vectors for the third place."""
    letters = np.random.default_rng(2024).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, DIMENSIONS))
    pairs = np.roll(letters, 2, axis=1)[:, None, :] * np.roll(letters, 1, axis=1)[None, :, :]
    return pairs.reshape(-1, DIMENSIONS), letters


def text_vector(text: str | None) -> np.ndarray | None:
    """Unit vector of a text's letter trigrams; None if it has no letter."""
    if not text:
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = np.concatenate([[0], _letter_numbers()[codes], [0]])
    # What lies between two words counts once, however long it is.
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])].astype(np.int64)
    if len(letters) < 3:
        return None
    pairs = letters[:-2] * LETTERS + letters[1:-1]
    grams, counts = np.unique(pairs * LETTERS + letters[2:], return_counts=True)
    first, last = _letter_vectors()
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(grams), 2048):
        part = grams[at : at + 2048]
        bound = first[part // LETTERS] * last[part % LETTERS]
        total += np.sqrt(counts[at : at + 2048]).astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


@dataclass
class Profiles:
    """Languages and their unit vectors."""

    languages: list[str]
    vectors: np.ndarray

    def closest(self, text: str | None) -> tuple[str, float]:
        """Best language of a text and its cosine, 0 at least."""
        vector = text_vector(text) if self.languages else None
        if vector is None:
            return UNDETERMINED, 0.0
        cosines = self.vectors @ vector
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, cosines[best])))


def fit_profiles(documents: DataFrame, text: str = "text", language: str = "lang", documents_each: int = 3000, id_column: str = "doc_id") -> Profiles:
    """Learn a profile for each language from rows that have one.

    At most about ``documents_each`` documents of a language are used, drawn by
    their ids, so that a language counts however alike its texts are. Rows without a text
    or a language are passed over.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    rows = rows.where("language IS NOT NULL")
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32))
    shares = F.create_map(*[F.lit(x) for name, count in counts.items() for x in (name, documents_each / count)])
    drawn = rows.where(spread(3, "id") < shares[F.col("language")])

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, value in zip(frame["language"], frame["text"]):
                if (vector := text_vector(value)) is not None:
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            yield pd.DataFrame({"language": list(sums), "vector": [v.tolist() for v in sums.values()]})

    parts = drawn.select("language", "text").mapInPandas(add_up, "language string, vector array<double>")
    places = parts.select("language", F.posexplode("vector").alias("place", "value"))
    sums = places.groupBy("language", "place").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector"))
    found = {r["language"]: np.array([v["value"] for v in r["vector"]]) for r in rows.collect()}
    names = sorted(found)
    vectors = np.array([found[n] / max(np.linalg.norm(found[n]), 1e-9) for n in names]).reshape(-1, DIMENSIONS)
    return Profiles(names, vectors.astype(np.float32))


def with_language(documents: DataFrame, profiles: Profiles, text: str = "text", name: str = "language") -> DataFrame:
    """Add column ``name``: a struct of ``language`` and ``score``, the cosine with its profile.

    A text that is null or has no letter gets ``und`` and score 0, as does every text
    if no language was learned. Whole texts are read, and every row is kept. A given column
    of that name is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("language string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.closest(t) for t in texts], columns=["language", "score"])

    return documents.withColumn(name, closest(F.col(text)))
