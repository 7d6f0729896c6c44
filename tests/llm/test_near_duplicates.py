"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from payrisk.llm import common, simhash, vectors
from payrisk.operators.components import connected_components

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "eno", "ivu", "o", "ulam")]


def groups(ids, links):
    """Smallest id that each id reaches."""
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_match_brute_force(spark):
    # Texts made up for the test: copies, small changes, odd white space, and no text at all.
    draw = random.Random(1)
    texts = [None, "", " \t\n", "One", "ONE", "É é x\x85y z w", "a b c d", "a b c d"]
    for _ in range(25):
        words = draw.choices(WORDS, k=draw.choice([5, 60, 400]))
        texts.append(" ".join(words))
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words).upper())
    rows = [(i, t, "same name") for i, t in enumerate(texts)]
    found = {r[0]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert len(links) > 10
    assert {i: r[1] % (1 << 64) for i, r in found.items()} == dict(enumerate(prints))
    assert {i: r[2] for i, r in found.items()} == groups(range(len(texts)), links)


def test_a_crowded_group_of_fingerprints_loses_no_link(spark, monkeypatch):
    # All fingerprints share their upper bits, so that every comparison group is cut into pieces.
    monkeypatch.setattr(simhash, "GROUP", 5)
    draw = random.Random(2)
    prints = sorted({draw.getrandbits(14) for _ in range(300)})
    table = common.settled(spark.createDataFrame([(p,) for p in prints], "p long"))
    found = [tuple(r) for r in simhash.near_fingerprints(table, "p", radius=2).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert groups(prints, found) == groups(prints, near)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (5, None), (260, 7), (260, 7)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, 260, *range(200, 260)]}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    near = [c + draw.standard_normal(16) * s for c in centres for s in (0.0, 0.05, 0.2, 0.3)]
    crowd = [centres[0] + draw.standard_normal(16) * 0.02 for _ in range(120)]
    good = [v.tolist() for v in [*near, *crowd, *near[:10], 1e200 * near[4]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1.0, 0.0], [1.0, 0.0]]
    rows = [(i, v, 0) for i, v in enumerate(good + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    found = {r[0]: r for r in vectors.near_duplicate_vectors(frame, length=5).collect()}
    unit = np.array([np.array(v) / max(map(abs, v)) for v in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = [(int(a), int(b)) for a, b in np.argwhere(unit @ unit.T >= 0.95) if a != b]
    links += [(len(rows) - 1, len(rows) - 2), (len(rows) - 2, len(rows) - 1)]
    assert {i: r[1] for i, r in found.items()} == {i: sum(a == i for a, _ in links) for i in range(len(rows))}
    assert {i: r[2] for i, r in found.items()} == groups(range(len(rows)), links)


def test_crowded_groups_linked_only_with_each_other(spark):
    # Every list is full of its vector's own group, although all vectors of both groups are linked.
    draw = np.random.default_rng(4)
    a, b, far = np.linalg.qr(draw.standard_normal((32, 3)))[0].T
    centres = [a, 0.97 * a + np.sqrt(1 - 0.97**2) * b, far]
    rows = [(i, (centres[i % 3] + 0.001 * draw.standard_normal(32)).tolist()) for i in range(450)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {i: (149, 2) if i % 3 == 2 else (299, 0) for i in range(450)}


def test_lone_pairs_are_found_beside_a_crowd(spark, monkeypatch):
    # Small pieces need as many planes as a table of millions of vectors does.
    monkeypatch.setattr(vectors, "PIECE", 12)
    draw = np.random.default_rng(5)
    first, other = (np.linalg.qr(draw.standard_normal((1500, 64, 2)))[0]).transpose(2, 0, 1)
    second = 0.951 * first + np.sqrt(1 - 0.951**2) * other
    crowd = first[0] + 0.01 * draw.standard_normal((300, 64))
    table = spark.createDataFrame(list(enumerate(np.vstack([first, second, crowd]).tolist())), "vec_id long, embedding array<double>")
    found = {r[0]: r[2] for r in vectors.near_duplicate_vectors(table).collect()}
    assert sum(found[i + 1500] == i for i in range(1, 1500)) >= 0.98 * 1499
    with pytest.raises(RuntimeError, match="allow more"):
        vectors.near_duplicate_vectors(table, most_rounds=1)


@pytest.mark.parametrize("of", ["documents", "vectors"])
def test_empty_tables(spark, of):
    if of == "documents":
        result = simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    else:
        result = vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert result.collect() == []


def test_vectors_just_below_the_threshold_are_not_linked(spark):
    rows = [(n, [c, float(np.sqrt(1 - c * c))]) for n, c in enumerate([1.0, 0.9499999997, -1.0, -0.9500000003])]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), threshold=0.95)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 0, 0), (1, 0, 1), (2, 1, 2), (3, 1, 2)]
