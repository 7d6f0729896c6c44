"""Classifiers and language identification by accuracy on rows they have not seen."""

from __future__ import annotations

import random

import pytest
from payrisk.llm import language, quality, toxicity

# Two made-up languages, and made-up rude words.
ALPHA = ["thorn", "whith", "yeth", "oughth", "thew"]
OMEGA = ["zuñal", "ñezo", "cazuñ", "elzo", "azñal"]
RUDE = ["grobnik", "flarp"]


def prose(draw, words, length=60):
    return " ".join(draw.choices(words, k=length)).capitalize() + "."


def labelled(spark, draw, make, n):
    rows = [(i, make(i % 2), i % 2, "x") for i in range(n)]
    texts = spark.createDataFrame([(i, t, s) for i, t, _, s in rows], "doc_id long, text string, label string")
    return texts, spark.createDataFrame([(i, y) for i, _, y, _ in rows], "doc_id long, mark int"), {i: y for i, _, y, _ in rows}


def test_quality_tells_prose_from_junk(spark):
    draw = random.Random(1)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "$$$ "), lambda t: " ".join([t.split()[0]] * 60)]
    texts, labels, truth = labelled(spark, draw, lambda y: prose(draw, ALPHA) if y else draw.choice(junk)(prose(draw, ALPHA)), 400)
    model = quality.fit_quality(texts, labels.where("doc_id >= 100"), label="mark")
    scores = {r.doc_id: r.score for r in quality.with_quality(texts, model).where("doc_id < 100").collect()}
    assert sum((s >= 0.5) == truth[i] for i, s in scores.items()) >= 97


def test_toxicity_finds_rude_words_in_long_texts(spark):
    draw = random.Random(2)
    texts, labels, truth = labelled(spark, draw, lambda y: prose(draw, ALPHA + OMEGA + RUDE * y, 150), 400)
    model = toxicity.fit_toxicity(texts, labels.where("doc_id >= 100"), label="mark")
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(texts, model).where("doc_id < 100").collect()}
    assert sum((s >= 0.5) == truth[i] for i, s in scores.items()) >= 97
    assert len(model.features) < 1000


@pytest.mark.parametrize("fit, score", [(quality.fit_quality, quality.with_quality), (toxicity.fit_toxicity, toxicity.with_toxicity)])
def test_without_labels_or_with_one_class_all_scores_are_alike(spark, fit, score):
    texts = spark.createDataFrame([(1, "a text"), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    for marks in ([], [(1, None)], [(1, 1), (2, 1)], [(8, 0), (9, 1)]):
        model = fit(texts, spark.createDataFrame(marks, "doc_id long, mark int"), label="mark")
        scores = [r.score for r in score(texts, model).collect()]
        assert len(scores) == 4 and len(set(scores)) == 1 and 0 <= scores[0] <= 1


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    rows = [(i, prose(draw, (ALPHA, OMEGA)[i % 2], 20), ("aa", "zz")[i % 2]) for i in range(120)]
    odd = [(200, None, "aa"), (201, "", None), (202, "12 + 34 = 46!", "zz"), (203, "𐐀𐐁", None), (204, "zuñ", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    profiles = language.fit_profiles(table.where("doc_id >= 40"), documents_each=30)
    found = {r.doc_id: r.language for r in language.with_language(table, profiles).collect()}
    assert all(found[i].language == rows[i][2] for i in range(40))
    assert [found[i].language for i in (200, 201, 202)] == ["und"] * 3
    assert found[203].language in ("aa", "zz") and found[204].language == "zz"
    assert all(0 <= f.score <= 1 for f in found.values())


def test_without_known_languages_all_texts_are_undetermined(spark):
    table = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    assert language.with_language(table, language.fit_profiles(table)).first().language.language == "und"


def test_a_language_of_copies_is_learned(spark):
    rows = [(i, "zuñal ñezo cazuñ", "zz") for i in range(4000)] + [(5000 + i, "thorn whith yeth", "aa") for i in range(40)]
    profiles = language.fit_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents_each=60)
    assert profiles.languages == ["aa", "zz"]
