"""Near duplicates against all pairs, signatures against exact similarities, components against a plain search."""

from __future__ import annotations

import collections
import random

import numpy as np

from ledgerflow.llm import near
from ledgerflow.operators.components import connected_components
from tests.llm.tables import documents, odd_texts


def similarity(a: str, b: str) -> float:
    def bag(text: str) -> collections.Counter:
        words = text.lower().split()
        return collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / sum((x | y).values())


def prose(rng: random.Random, size: int) -> list[str]:
    return [f"w{rng.randrange(3000)}" for _ in range(size)]


def changed(rng: random.Random, words: list[str], times: int) -> str:
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def classes(n: int, links) -> list[int]:
    parent = list(range(n))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return [top(i) for i in range(n)]


def test_signatures_are_unbiased():
    rng = random.Random(3)
    left = [prose(rng, 150) * rng.choice([1, 2, 5]) for _ in range(200)]
    right = [changed(rng, w, i % 12) for i, w in enumerate(left)]
    left = [" ".join(w) for w in left]
    exact = near.similarities(left, right)
    assert np.allclose(exact, [similarity(a, b) for a, b in zip(left, right, strict=True)])

    def signed(texts: list[str]) -> np.ndarray:
        return near.signatures(*near.shingles(texts), len(texts))

    error = (signed(left) == signed(right)).mean(axis=1) - exact
    assert abs(error.mean()) < 0.01 and error.std() < 0.05


def test_all_links_are_found(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(30):
        base = prose(rng, rng.randrange(20, 300))
        texts += [changed(rng, base, rng.randrange(len(base) // 25 + 1)) for _ in range(rng.randrange(1, 8))]
    hot = prose(rng, 200)
    texts += [changed(rng, hot, rng.randrange(9)) for _ in range(120)] + [" ".join(hot)] * 60
    texts += ["short text", "Short  text", "short text too"]
    pairs = [(i, j) for j in range(len(texts)) for i in range(j) if similarity(texts[i], texts[j]) >= 0.8]
    want = classes(len(texts), pairs)
    docs = documents(spark, texts, {"content": 1, "class": 2, "a": 3})
    got = {r.doc_id: (r.class_id, r.class_size) for r in near.near_copies(docs).collect()}
    assert got == {i: (c, want.count(c)) for i, c in enumerate(want)}
    kept = near.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_odd_rows(spark):
    texts = odd_texts(11, 40)
    rows = documents(spark, texts)
    got = {r.doc_id: r.class_id for r in near.near_copies(rows).collect()}
    assert sorted(got) == list(range(len(texts)))
    assert all(got[i] == i for i, t in enumerate(texts) if not (t or "").strip())
    assert near.near_copies(rows.filter("false")).count() == 0
    unknown = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (None, "other words")], "doc_id long, text string")
    assert sorted((tuple(r) for r in near.near_copies(unknown).collect()), key=str) == [(7, 7, 2), (None, 7, 2), (None, None, 1)]


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 80)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(80)]
    want = classes(300, links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame([(b, a) for a, b in links], "a long, b long")).collect()}
    assert got == {i: want[i] for link in links for i in link if link[0] != link[1]}
