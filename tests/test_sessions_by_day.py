"""Daily session tables and shared page sequences."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from pathlib import Path

import pytest

from payrisk.operators.page_sequences import page_sequences
from payrisk.operators.web import daily_sessions
from payrisk.schema import SESSION_SCHEMA
from payrisk.sources.transactions import read_daily_tables, write_daily_tables


def hit(page, kind="PAGE"):
    return (1, kind, (page, "title"))


def session(number, day, hits, visitor="v"):
    return (number, day, visitor, None, "app", hits)


def test_each_day_has_its_own_table(spark, tmp_path):
    root = str(tmp_path / "sessions")
    first = session(1, "20260301", [hit("/a"), hit(None), hit("/a", "EVENT"), (4, "PAGE", None)])
    rows = [first, first, session(2, "20260301", None), session(3, "20260302", [], None), session(4, "20260303", [hit("/b")], "w")]

    def report(*days):
        return {tuple(r) for r in daily_sessions(read_daily_tables(spark, root, *days)).collect()}

    def files(day):
        return {f.name for f in Path(root).glob(f"*{day}/*.parquet")}

    write_daily_tables(spark.createDataFrame(rows, SESSION_SCHEMA), root)
    assert report() == {("20260301", 2, 1, 3), ("20260302", 1, 0, 0), ("20260303", 1, 1, 1)}
    assert report("20260302", "20260303") == {("20260302", 1, 0, 0), ("20260303", 1, 1, 1)}

    before = files("20260301"), files("20260303")
    write_daily_tables(spark.createDataFrame([session(5, "20260303", [hit("/c")] * 2), session(6, "20260303", [])], SESSION_SCHEMA), root)
    assert report("20260303") == {("20260303", 2, 1, 2)}
    assert files("20260301") == before[0] and files("20260303").isdisjoint(before[1])


def test_a_range_reads_only_its_tables(spark, tmp_path):
    root = str(tmp_path / "sessions")
    write_daily_tables(spark.createDataFrame([session(n, f"2026030{n}", [hit("/a")]) for n in range(1, 6)], SESSION_SCHEMA), root)
    chosen = read_daily_tables(spark, root, "20260302", "20260303")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard_day" in plan
    assert {r.session_id for r in chosen.collect()} == {2, 3}


@pytest.mark.parametrize("share", [0.05, 0.2])
def test_page_sequences_equal_all_subsequences_counted(spark, share):
    draw = random.Random(8)
    visits = [[draw.choice("abcde") for _ in range(draw.randrange(7))] for _ in range(200)]
    # Hits that are no page views, have no path or carry a query string.
    noise = [hit("/x", "EVENT"), hit(None), (9, "PAGE", None)]
    rows = [session(n, "20260301", [*noise, *(hit(f"/{p}{draw.choice(['', '?q=1', '#top'])}") for p in v)]) for n, v in enumerate(visits)]
    rows += [*rows[:30], session(900, "20260301", None)]
    counts = Counter()
    for v in visits:
        counts.update({s for n in range(1, len(v) + 1) for s in itertools.combinations(v, n)})
    expected = {tuple(f"/{p}" for p in s): n for s, n in counts.items() if n / 201 >= share}
    found = page_sequences(spark.createDataFrame(rows, SESSION_SCHEMA), share).collect()
    assert {tuple(r.pages): r.sessions for r in found} == expected and len(found) == len(expected)
    assert all(r.share == r.sessions / 201 for r in found)


def test_no_sessions_share_no_pages(spark):
    assert page_sequences(spark.createDataFrame([], SESSION_SCHEMA)).isEmpty()
    assert page_sequences(spark.createDataFrame([session(1, "20260301", None)], SESSION_SCHEMA)).isEmpty()
