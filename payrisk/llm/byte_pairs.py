"""Byte-level BPE by a transducer: texts to token ids and back.

Merging pairs by rank looks at a whole word at once. A transducer reads it byte by byte
instead. Its state holds every way in which the word so far may be cut into tokens, and
a token leaves as soon as all of them agree on it, which takes a few bytes of lookahead.
States and moves are worked out when a text first needs them, and then remembered.

Decoding reads ids one by one in the same manner: a state machine for UTF-8 holds back the
bytes of an unfinished character until the next token brings the rest.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rank file of the default vocabulary, in the tokenizer folder.
RANKS = "byte_bpe_multi_50k.tiktoken"
#: How a text is split before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a worker remembers, and states and pairs of tokens, each; it works out the rest again.
REMEMBERED_WORDS, REMEMBERED = 250_000, 60_000
#: Texts of a batch that exist as Python objects at the same time, at most.
TEXTS_AT_ONCE = 200
#: Longer texts are read piece by piece, so that their words never exist all at once.
LONG_TEXT = 1 << 20

#: White space as the vocabulary's own library has it: without the four separators U+001C to U+001F.
_SPLITTER = regex.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", r"[^\p{White_Space}\p{L}\p{N}]").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """A rank file of the tokenizer folder, which is ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def ranks_of(file: bytes) -> dict[bytes, int]:
    """Tokens and their ids, which are their ranks as well."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, file.splitlines()))}


def halves(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """The two parts that are joined last when neighbours of the lowest rank are joined again and again."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        _, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


#: One way to cut the bytes read so far: the last whole token, ids not given out yet, and how far the next token has come.
Cut = tuple[bytes, bytes, int]


class State(dict):
    """All cuts that may still turn out right. Maps the next byte to the next state and the ids that leave."""

    __slots__ = ("transducer", "cuts")

    def __init__(self, transducer: Transducer, cuts: tuple[Cut, ...]):
        super().__init__()
        self.transducer, self.cuts = transducer, cuts

    def __missing__(self, byte: int) -> tuple[State, bytes]:
        self[byte] = move = self.transducer.move(self.cuts, byte)
        return move


class Transducer:
    """Ids of a word, from its bytes in order. Ids are little-endian 32-bit numbers.

    Two tokens may follow each other if merging their bytes gives these two again. A word
    has exactly one cut in which that holds throughout, and it is the one that merging finds.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        # All tokens as a tree: node and next byte lead to a node, which may be a token and may lead on.
        self.onward: dict[int, int] = {}
        self.whole: list[bytes | None] = [None]
        self.leads_on = [True]
        for token in ranks:
            node = 0
            for byte in token:
                self.leads_on[node] = True
                node = self.onward.setdefault(node << 8 | byte, len(self.whole))
                if node == len(self.whole):
                    self.whole.append(None)
                    self.leads_on.append(False)
            self.whole[node] = token
        self.edges: tuple[dict, dict] = {}, {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.states: dict[tuple[Cut, ...], State] = {}
        self.start = self.state(((b"", b"", 0),))

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Parts at the left (0) or right (1) edge of a token while it is merged, each with the rank that ends it."""
        known = self.edges[side]
        if token not in known:
            earlier = []
            if len(token) > 1:
                *parts, (half, _) = self.edge(halves(token, self.ranks)[-side], side)
                earlier = [*parts, (half, self.ranks[token])]
            known[token] = [*earlier, (token, len(self.ranks))]
        return known[token]

    def follows(self, token: bytes, then: bytes) -> bool:
        """Whether one token may come after another; any may come first."""
        if not token or token + then in self.ranks:
            return not token
        known = self.pairs.get((token, then))
        if known is None:
            known = self.stay_apart(token, then)
            if len(self.pairs) < REMEMBERED:
                self.pairs[token, then] = known
        return known

    def stay_apart(self, token: bytes, then: bytes) -> bool:
        """Whether merging the bytes of two tokens never joins a part of one with a part of the other."""
        left, right = iter(self.edge(token, 1)), iter(self.edge(then, 0))
        (a, a_ends), (b, b_ends) = next(left), next(right)
        never = len(self.ranks)
        while True:
            joined = self.ranks.get(a + b, never)
            # Of equal ranks, the leftmost is merged first.
            if joined < a_ends and joined <= b_ends and joined < never:
                return False
            if a_ends == b_ends == never:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)

    def state(self, cuts: tuple[Cut, ...]) -> State:
        if cuts not in self.states:
            self.states[cuts] = State(self, cuts)
        return self.states[cuts]

    def lengthen(self, cuts: Iterable[Cut], byte: int) -> list[Cut]:
        """All cuts with one more byte, without those that no token fits."""
        longer, last = [], None
        for token, ids, node in cuts:
            node = self.onward.get(node << 8 | byte)
            if node is None:
                continue
            if self.leads_on[node]:
                longer.append((token, ids, node))
            # Only one cut can end here.
            if last is None and (then := self.whole[node]) and self.follows(token, then):
                last = then, ids + self.packed[then], 0
        longer.append(last)
        return longer

    def move(self, cuts: tuple[Cut, ...], byte: int) -> tuple[State, bytes]:
        """The next state, and the ids that all its cuts agree on."""
        longer = self.lengthen(cuts, byte)
        agreed = longer[0][1]
        for _, ids, _ in longer:
            while not ids.startswith(agreed):
                agreed = agreed[:-4]
        if agreed:
            longer = [(token, ids[len(agreed) :], node) for token, ids, node in longer]
        return self.state(tuple(longer)), agreed

    def finish(self, cuts: Iterable[Cut], byte: int) -> bytes:
        """Ids that leave when a word ends with this byte: those of the one cut that ends in a whole token."""
        for token, ids, node in cuts:
            node = self.onward.get(node << 8 | byte, 0)
            if (then := self.whole[node]) and self.follows(token, then):
                return ids + self.packed[then]
        raise ValueError("the vocabulary lacks a token for some byte")

    def ids(self, word: bytes) -> bytes:
        """Ids of a word. A word that is a token itself is that token."""
        if word in self.packed:
            return self.packed[word]
        state, out, full = self.start, b"", len(self.states) >= REMEMBERED
        for at, byte in enumerate(word[:-1]):
            move = state.get(byte)
            if move is None:
                if full:
                    # No state is made for the rest of a rare word: its cuts are lengthened as they are.
                    cuts = state.cuts
                    for later in word[at:-1]:
                        cuts = self.lengthen(cuts, later)
                    return out + self.finish(cuts, word[-1])
                move = state[byte]
            state = move[0]
            if move[1]:
                out += move[1]
        return out + self.finish(state.cuts, word[-1])


class WordIds(dict):
    """Ids of a space and the word after it, with its punctuation; common ones are remembered."""

    #: A space beside other white space belongs to a run that must stay whole.
    joined_space = regex.compile(r" \s")
    single_space = regex.compile(r"(?<=\S) (?=\S)")

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        # A space and letters are one piece, whatever the letters.
        ids = self.transducer.ids(b" " + word.encode()) if word.isalpha() else self.split(" " + word)
        if len(self) < REMEMBERED_WORDS and len(word) < 40:
            self[word] = ids
        return ids

    def split(self, text: str) -> bytes:
        """Ids of a text, piece by piece."""
        return b"".join([self.pieces.get(piece[0]) or self.piece(piece[0]) for piece in _SPLITTER.finditer(text)])

    def piece(self, text: str) -> bytes:
        ids = self.transducer.ids(text.encode())
        if len(self.pieces) < REMEMBERED and len(text) < 40:
            self.pieces[text] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        """Ids of a whole text. A single space always begins a piece, so words are looked up alone."""
        if len(text) > LONG_TEXT:
            return np.frombuffer(self.split(text), dtype="<i4")
        first, *words = self.single_space.split(text) if self.joined_space.search(text) else text.split(" ")
        return np.frombuffer(self.split(first) + b"".join(map(self.__getitem__, words)), dtype="<i4")


class Unfinished(dict):
    """Bytes of an unfinished character. Maps the next id to the text that it completes and what is unfinished then."""

    def __init__(self, tokens: Mapping[int, bytes], states: dict[bytes, Unfinished], held: bytes = b""):
        super().__init__()
        self.tokens, self.states, self.held = tokens, states, held
        states[held] = self

    def __missing__(self, number: int | None) -> tuple[str, Unfinished]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        # An id that is no token stands for bytes that are no text.
        text = machine.decode(self.held + self.tokens.get(number, b"\xff"))
        held = machine.getstate()[0]
        self[number] = move = text, self.states.get(held) or Unfinished(self.tokens, self.states, held)
        return move


def decoded(ids: Iterable[int | None], start: Unfinished) -> str:
    """Text of some ids, read one by one."""
    state, out = start, []
    for number in ids:
        text, state = state[number]
        out.append(text)
    return "".join(out) + ("�" if state.held else "")


def _in_slices(batch: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """A batch converted a few rows at a time, so that only its Arrow values exist as a whole."""
    return pa.concat_arrays([convert(batch.slice(at, TEXTS_AT_ONCE)) for at in range(0, max(1, len(batch)), TEXTS_AT_ONCE)])


def encoded_batch(texts: pa.Array, words: WordIds) -> pa.Array:
    """Token ids of each text of a binary column. Bytes that are no UTF-8 count as replacement characters."""

    def convert(some: pa.Array) -> pa.Array:
        ids = [words.of(text.as_py().decode("utf-8", "replace")) for text in some]
        bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return _in_slices(texts, convert)


def decoded_batch(ids: pa.Array, start: Unfinished) -> pa.Array:
    """Text of each row of token ids."""
    return _in_slices(
        ids, lambda some: pa.array([decoded(numbers.values.to_numpy(zero_copy_only=False).tolist(), start) for numbers in some], pa.string())
    )


@lru_cache(1)
def _encoder(file: bytes) -> WordIds:
    return WordIds(ranks_of(file))


@lru_cache(1)
def _decoder(file: bytes) -> Unfinished:
    return Unfinished({rank: token for token, rank in ranks_of(file).items()}, {})


def token_ids(spark: SparkSession, ranks: bytes) -> Callable[[Column], Column]:
    """A function of a text column: its token ids as an array, from the whole text. A null text is empty.

    ``ranks`` is the content of a rank file (see ``read_ranks``). Bytes that are no UTF-8
    count as replacement characters.
    """
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoded_batch(texts, _encoder(sent.value))

    return lambda text: encode(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def text_of(spark: SparkSession, ranks: bytes) -> Callable[[Column], Column]:
    """A function of a column of token ids: their text. A null array is an empty text.

    Ids outside the vocabulary, null ones and incomplete characters become replacement characters.
    """
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoded_batch(ids, _decoder(sent.value))

    return lambda ids: decode(F.coalesce(ids, F.array().cast("array<int>")))


def with_token_ids(documents: DataFrame, text: str = "text", name: str = "ids", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, or replace the column of that name. No row is dropped."""
    return documents.withColumn(name, token_ids(documents.sparkSession, read_ranks(tokenizer_dir))(F.col(text)))


def with_text(documents: DataFrame, ids: str = "ids", name: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the text of each row's token ids, or replace the column of that name. No row is dropped."""
    return documents.withColumn(name, text_of(documents.sparkSession, read_ranks(tokenizer_dir))(F.col(ids)))
