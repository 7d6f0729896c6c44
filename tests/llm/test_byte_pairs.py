"""Byte-level BPE: the same ids as the vocabulary's own library, and the same text back."""

from __future__ import annotations

import hashlib
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm import byte_pairs, queries

RANKS = byte_pairs.ranks_of(byte_pairs.read_ranks())
EXPECTED = tiktoken.Encoding("expected", pat_str=byte_pairs.SPLIT, mergeable_ranks=RANKS, special_tokens={})
PIECES = byte_pairs.WordIds(RANKS)
ODD = [None, "", " ", "  a\n\n b\t", "don't  STOP", "日本語のテキスト", "a" * 3000, "\x1c\x1d x", "é́👩‍👩‍👧", "<|endoftext|>", "\x00\x01", "x" + " " * 500 + "y"]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("aeinrst' 1\né", max_size=60), st.lists(st.sampled_from(list(RANKS)), max_size=9).map(lambda t: b"".join(t).decode("utf-8", "ignore"))))
def test_same_ids_as_the_library(text):
    assert PIECES.of(text).tolist() == EXPECTED.encode_ordinary(text)


def test_full_memory_changes_nothing(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 10)
    pieces, text = byte_pairs.WordIds(RANKS), "Zuverlässige Übersetzungen entstehen schrittweise, nicht plötzlich. " * 3
    assert pieces.of(text).tolist() == EXPECTED.encode_ordinary(text)


def test_columns(spark):
    rows = spark.createDataFrame([(n, text, [0]) for n, text in enumerate(ODD)], "id long, text string, ids array<int>")
    found = byte_pairs.with_text(byte_pairs.with_token_ids(rows), name="back").orderBy("id").collect()
    assert [r.ids for r in found] == [EXPECTED.encode_ordinary(text or "") for text in ODD]
    assert [r.back for r in found] == [text or "" for text in ODD]
    assert byte_pairs.with_token_ids(rows.limit(0)).collect() == []


def test_a_batch_is_never_whole_in_python():
    text = "日本語のテキスト" * 30
    ids = pa.array([EXPECTED.encode_ordinary(text)] * 2000, pa.list_(pa.int32()))
    decoder = byte_pairs._decoder(byte_pairs.read_ranks())
    byte_pairs.decoded_batch(ids[:1], decoder)
    tracemalloc.start()
    back = byte_pairs.decoded_batch(ids, decoder)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert back.to_pylist() == [text] * 2000
    assert peak < back.nbytes / 2


def test_bytes_that_are_no_text(spark):
    euro = EXPECTED.encode_ordinary("€")
    split = [RANKS[b"\xe2"], RANKS[b"\x82"], RANKS[b"\xac"]]
    given = [split, split[:2], [split[0], *euro], [None, 10**6], None]
    rows = spark.createDataFrame([(n, ids) for n, ids in enumerate(given)], "id long, ids array<int>")
    assert [r.text for r in byte_pairs.with_text(rows).orderBy("id").collect()] == ["€", "�", "�€", "��", ""]
    broken = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert byte_pairs.with_token_ids(broken).first().ids == EXPECTED.encode_ordinary("a�b")


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01"])
def test_query_digests(spark, sf001, table):
    folder = sf001.replace("sf0.01", table)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    found = queries.token_round_trip(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = EXPECTED.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
