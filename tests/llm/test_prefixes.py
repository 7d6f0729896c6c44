"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from payrisk.llm.prefixes import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_trie(conversations):
    members, ends = {}, {}
    for number, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(number)
        ends.setdefault(path, []).append(number)
    rows = []
    for path, convs in members.items():
        inside = [p for p in members if p[: len(path)] == path]
        rows.append((
            min(convs),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in inside),
            sum(not any(len(q) > len(p) and q[: len(p)] == p for q in members) for p in inside),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in inside if p),
            hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


# Turns made up for the test.
TURNS = [("user", "one two"), ("assistant", "yes"), ("user", ""), (None, None), ("user:", "a  b\tc"), ("assistant", "one two")]


@pytest.mark.parametrize("block, partitions", [(1, "3"), (3, "2"), (7, "5"), (20_000, "1"), (20_000, "6")])
def test_equals_plain_trie(spark, block, partitions):
    choose = random.Random(block + len(partitions))
    conversations = [(n, [choose.choice(TURNS[: 2 + n % 5]) for _ in range(choose.randrange(6))]) for n in choose.sample(range(1000), 120)]
    conversations += [(2000 + n, TURNS[:4]) for n in range(40)] + [(3000, None), (3001, [])]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        given = spark.createDataFrame([(n, t, "own") for n, t in conversations], SCHEMA)
        found = conversation_trie(given, block=block).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found), key=str) == plain_trie(conversations)


def test_only_conversations_without_turns(spark):
    found = conversation_trie(spark.createDataFrame([(5, [], ""), (3, None, ""), (None, [], "")], SCHEMA)).collect()
    assert [tuple(r) for r in found] == plain_trie([(5, []), (3, [])])


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
