"""Packed sequences and shards: nothing lost, nothing twice, sizes as promised."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from payrisk.llm import packing, queries, sharding
from payrisk.llm.common import settled
from pyspark.sql import functions as F
from tokenizers import Tokenizer


def test_packed_ids_are_the_tokenizers(spark):
    draw = random.Random(1)
    odd = [None, "", " ", "  two  spaces ", "a \n b\n\n c\t d", "it's 'tis  x　y", "日本 語!!", "<|endoftext|> x", "x" * 3000, "Word, word; WORD 123 4"]
    texts = odd + [" ".join(draw.choices(["thorn", "Yeth,", "ought\nnew", "42"], k=draw.randrange(900))) for _ in range(30)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    packed = packing.pack(settled(packing.token_pieces(table, capacity=200)), capacity=200)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[i])
        assert b"".join(p[3] for p in own) == ids.tobytes()
        assert [p[0] for p in own] == list(range(len(own))) and all(p[2] == 200 for p in own[1:])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 200
    assert len(sequences) <= -(-sum(r.length for r in rows) // 200) + 2
    whole = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(r.length for r in rows) and all(len(r.ids) == 4 * r.length for r in whole)
    assert packing.pack(settled(packing.token_pieces(table.limit(0)))).collect() == []
    again = packing.pack(settled(packed.select("length", "offset", "sequence_id")), capacity=200)
    assert again.columns == ["length", "sequence_id", "offset"] and again.count() == len(rows)


def test_plan_fills_as_well_as_single_best_fit():
    draw = random.Random(2)
    lengths = sorted((draw.randint(1, 50) for _ in range(500)), reverse=True)
    counts = {n: lengths.count(n) for n in set(lengths)}
    used = defaultdict(int)
    for p in packing.plan_best_fit(counts, 50):
        for n in range(p.count):
            assert used[p.sequence_id + n] == p.offset
            used[p.sequence_id + n] += p.length
    assert sum(used.values()) == sum(lengths) and max(used.values()) <= 50
    rooms: list[int] = []
    for n in lengths:
        fitting = [i for i, r in enumerate(rooms) if r >= n]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(50 - n)
    assert len(used) == len(rooms)


def test_shards_are_even_and_keep_copies_together(spark):
    draw = random.Random(3)
    rows = [(i, draw.randint(1, 100), draw.choice(["a", "b", None]), i % 400) for i in range(3000)] + [(5000 + i, 50, "a", -1) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, size long, lang string, copy long").withColumn("shard", F.lit("given"))
    dimensions = {"size": F.col("size"), "lang": F.crc32(F.col("lang").cast("binary"))}
    placed = sharding.assign_shards(table, "size", dimensions, F.col("copy"), "doc_id", shards=6).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    sizes, slots, copies = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        copies[r.size, r.lang, r.copy].add(r.shard)
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {copy for (_, _, copy), s in copies.items() if len(s) > 1} <= {-1}
    assert sharding.assign_shards(table.limit(0), "size", dimensions, F.col("copy"), "doc_id", shards=6).collect() == []


def test_query_keeps_copies_in_one_shard(spark, sf001):
    placed = queries.balanced_shards(spark, sf001).collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for r in placed:
        shards[r.text_crc32].add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in shards.values())
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.2 * min(sizes.values())
