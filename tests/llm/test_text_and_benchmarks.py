"""Main text of pages, benchmark leaks and preference examples on small made-up inputs."""

from __future__ import annotations

import random
import time
from itertools import product

import numpy as np
import pytest
from payrisk.llm import decontamination
from payrisk.llm.decontamination import benchmark_leaks, common_subsequence
from payrisk.llm.main_text import main_text, minimum_cut, with_main_text
from payrisk.llm.preferences import preference_examples

PARAGRAPH = "A paragraph of some length, which tells a story &amp; goes on for a while before it ends."
TOLD = PARAGRAPH.replace("&amp;", "&")


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Home</a></nav>", ""),
        (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{PARAGRAPH}<p>So  it\n<b>is</b>.</article><footer>&copy; Us</footer>", f"Title\n{TOLD}\nSo it is."),
        (f"<script>if (a < b) '<p>'</script><main><p>{PARAGRAPH}</p><!-- <p>no</p> --><aside>{PARAGRAPH}</aside></main>", TOLD),
        (f"<div class='sidebar'><p>{PARAGRAPH}</p></div><div><h2>Title</h2><p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p></div>", f"Title\n{TOLD}\nShort.\n{TOLD}"),
        (f"<article><p>{PARAGRAPH}</p></article><section id='comments'><article><p>{PARAGRAPH}</p></article></section>", TOLD),
        *[
            (f"<div class='menu'><a href='/'>Home</a></div>{begin}<h1>Title</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>{end}<div class='cookie-notice'>We use cookies.</div>", f"Title\n{TOLD}\n{TOLD}")
            for begin, end in [("<div id='content' class='site-content has-sidebar'>", "</div>"), ("<article class='post share-enabled'>", "</article>"), ("<main class='search-friendly'>", "</main>")]
        ],
        (f"<form><div class='menu'><a href='/'>Home</a></div><h1>Title</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></form>", f"Title\n{TOLD}\n{TOLD}"),
        (f"<header><h1>Site</h1></header><article><p>{PARAGRAPH}</p></article><div class='comments'><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>", TOLD),
        (f"<article><p title='a > b'>{PARAGRAPH}</p><div class='cookie-notice'>We use cookies.</div><form>Name <input></form></article>", TOLD),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_deeply_nested_page_takes_no_time():
    start = time.perf_counter()
    assert main_text("<div class='menu'>" * 20_000 + "<div>" * 20_000 + "</b></p>" * 20_000) == ""
    assert time.perf_counter() - start < 2


def test_main_text_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, "t"), (1, None, "t"), (2, "<p", "t")], "page_id long, html string, text string")
    assert [r.text for r in with_main_text(pages).collect()] == ["", "", ""]


def test_minimum_cut_costs_least():
    draw = random.Random(1)
    for _ in range(60):
        leanings = [draw.uniform(-3, 3) for _ in range(7)]
        edges = [(a, b, draw.uniform(0, 2)) for a in range(7) for b in range(a) if draw.random() < 0.4]

        def cost(labels, leanings=leanings, edges=edges):
            given_up = sum(abs(x) for x, kept in zip(leanings, labels) if kept != (x > 0))
            return given_up + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(minimum_cut(leanings, edges)) == pytest.approx(min(map(cost, product([True, False], repeat=7))))


def test_common_subsequence():
    draw = random.Random(2)
    for _ in range(200):
        a, b = (draw.choices("abcd", k=draw.randrange(12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(a, b) == table[-1][-1]


def test_leaks_are_found_and_clean_documents_left(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("bdfglmnprstaeiou", k=6)) for _ in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=20)) + ". " + " ".join(draw.choices(words, k=5)) + ".") for i in range(20)]
    documents = []
    for i, text in items:
        reworded = text.split()
        for place in draw.sample(range(20), 3):
            reworded[place] = draw.choice(words)
        around = [" ".join(draw.choices(words, k=90)) for _ in range(4)]
        documents += [(3 * i, f"{around[0]} {text.upper()} {around[1]}"), (3 * i + 1, f"{around[1]} {' '.join(reworded)} {around[2]}"), (3 * i + 2, f"{around[2]} {around[3]}")]
    rows = spark.createDataFrame([*documents, (100, None), (101, ""), (0, documents[0][1])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (52, "too short")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in benchmark_leaks(rows, benchmark).collect())
    assert found == sorted([(0, 0)] + [(3 * i + k, i) for i in range(20) for k in (0, 1)])
    assert benchmark_leaks(rows.limit(0), benchmark).collect() == []
    assert benchmark_leaks(rows, benchmark.limit(0)).collect() == []


def test_short_items_and_unspaced_scripts_are_found_word_for_word(spark):
    items = [(1, "What is the capital of Peru?"), (2, "図書館はどこにありますか"), (3, "Lima"), (4, "...")]
    texts = ["He asked: what is the capital of peru? Nobody knew.", "昨日、図書館はどこにありますか、と聞いた。", "the capital of Peru is what", "library in Lima", "図書館", "", None]
    documents = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    found = benchmark_leaks(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 2), (3, 3)}


def test_leak_deep_in_a_very_long_text(spark):
    words = [f"w{n * 7919 % 1009}" for n in range(40_000)]
    item = " ".join(f"leak{n} w{n}" for n in range(20))
    texts = [" ".join([*words[:at], item, *words[at:]]) for at in (0, 16_370, 16_384, 39_999)] + [" ".join(words)]
    documents = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    found = benchmark_leaks(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2, 3]


def test_every_passage_of_every_document_is_learned_from(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefgh", k=size)) for size in (1, 49, 50, 51, 700, 40_000)] + ["x y", "", None]
    word_ids = {w.encode(): n for n, w in enumerate("abcdef")}
    together, documents = np.zeros((6, 6)), np.zeros(6)
    for text in texts:
        words = (text or "").split()
        documents += [w.decode() in words for w in word_ids]
        for at in range(0, len(words) + 1, 16_384):
            stretch = words[at : at + 16_384]
            for start in range(0, len(stretch), 50):
                counts = np.array([stretch[start : start + 50].count(w.decode()) for w in word_ids])
                together += np.outer(counts, counts) / max(1, counts.sum())
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    total, sums = decontamination._corpus_sums(rows, word_ids, np.eye(6, dtype=np.float32))
    assert total == len(texts)
    assert sums[:, 0].tolist() == documents.tolist()
    assert np.allclose(sums[:, 1:], together, rtol=1e-4)


def test_reworded_leaks_of_common_words_are_found(spark):
    # Benchmark words are in most documents, as those of a large corpus are; the words put in are rare.
    draw = random.Random(4)
    words = ["".join(draw.choices("bdfglmnprstaeiou", k=6)) for _ in range(80)]
    items = [(i, " ".join(draw.choices(words, k=25))) for i in range(10)]
    documents = [(i, " ".join(draw.choices(words, k=150))) for i in range(10, 600)]
    for i, text in items:
        reworded = text.split()
        for place in range(2, 25, 5):
            reworded[place] = f"other{i}x{place}"
        documents.append((i, " ".join([*draw.choices(words, k=60), *reworded, *draw.choices(words, k=60)])))
    rows = spark.createDataFrame(documents, "doc_id long, text string")
    found = benchmark_leaks(rows, spark.createDataFrame([(i, f"{t}.") for i, t in items], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(10)]


def test_preferences_share_their_prompt(spark):
    # Conversations made up for the test.
    turns = [
        (1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Hello!"), (1, "chosen", 2, "user", "Bye"), (1, "rejected", 0, "user", "Hi"),
        (1, "rejected", 1, "assistant", "What?"), (1, "rejected", 1, "assistant", "What?"), (2, "chosen", 0, "user", None), (2, "rejected", 0, None, ""),
        (3, "chosen", 0, "assistant", "Alone"), (4, "other", 0, "user", "?"), (None, "chosen", 0, "user", "?"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "pair_id long, side string, turn int, role string, text string, prompt string")
    found = {r.pair_id: r for r in preference_examples(table).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].prompt, found[1].prompt_turns) == ("<|user|>\nHi<|end|>\n", 1)
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\n", False), ("Hello!<|end|>\n", True), ("<|user|>\n", False), ("Bye<|end|>\n", False)]
    assert [tuple(s) for s in found[1].rejected] == [("<|assistant|>\n", False), ("What?<|end|>\n", True)] * 2
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert (found[3].prompt_turns, len(found[3].chosen), found[3].rejected) == (0, 2, [])
    assert preference_examples(table.limit(0)).collect() == []
