"""Near duplicates against a comparison of every pair of shingle sets, on texts made up here."""

from __future__ import annotations

import random
import re

import pytest

from surveyspark.llm import minhash


def slow_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def slow_groups(rows):
    sets = {i: slow_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in sets.items():
        for b, y in sets.items():
            if x and y and a < b and 100 * len(x & y) >= 80 * len(x | y):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


def drifting_texts(rng, versions):
    """Copies of copies, each with a few words changed, so that neighbours are alike and distant ones are not."""
    words = [f"Word{rng.randrange(400)}" for _ in range(rng.randrange(3, 220))]
    for _ in range(versions):
        words = words[:]
        for _ in range(rng.randrange(0, 1 + len(words) // 40)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
        yield rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("tile", [600, 7])
def test_groups_equal_the_pairwise_result(spark, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE", tile)
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "ONE", "two words", "two  words", "a b c", "A b c d", "a b c d", "É b c d", "é b c d"]
    for versions in (1, 2, 3, 8, 60):
        for _ in range(4):
            texts += drifting_texts(rng, versions)
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, node string")
    got = sorted(tuple(r) for r in minhash.near_duplicates(docs).collect())
    assert got == slow_groups(rows)


def test_many_copies_broadcast_or_shuffled(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BROADCAST_IDS", 1)
    texts = ["the same few words again and again"] * 300 + ["the same few words again and again now"] * 200 + ["other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(tuple(r) for r in minhash.near_duplicates(docs).collect())
    assert got == [(i, 1 if i == 500 else 4 + (i >= 300), i if i == 500 else 0, i in (0, 500)) for i in range(501)]


def test_odd_rows(spark, odd_docs):
    found = minhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert minhash.near_duplicates(odd_docs.limit(0)).collect() == []
