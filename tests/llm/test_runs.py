"""Periodic runs against a direct search over all periods, on texts made up here."""

from __future__ import annotations

import random

import numpy as np

from surveyspark.llm import runs


def slow_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(24, 3 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(rng):
    """A random text with repeated, interrupted and nested stretches."""
    words = []
    for _ in range(rng.randrange(1, 7)):
        part = [rng.choice("abcd") for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.5:
            part = part[:3] * rng.randrange(1, 12) + part
        words += part * rng.randrange(1, 9)
        words = words[:len(words) - rng.randrange(0, 4)]
    return words


def test_extensions_equal_a_direct_comparison():
    rng = random.Random(2)
    for size in (1, 2, 5, 40, 200, 700):
        words = [rng.randrange(2) for _ in range(size)] if size % 2 else ([0, 1, 1] * size)[:size]
        line = np.array(words + [9])
        i, j = (np.array(x) for x in zip(*[rng.sample(range(size + 1), 2) for _ in range(300)]))
        want = [next(k for k in range(size + 1) if line[a + k:a + k + 1] != line[b + k:b + k + 1]
                     or max(a, b) + k >= size) for a, b in zip(i, j)]
        assert runs.Extensions(line)(i, j).tolist() == want


def test_runs_equal_the_direct_search():
    rng = random.Random(4)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 500, list("ab") * 11 + ["a"], list("ab") * 12]
    texts += [repetitive(rng) for _ in range(150)]
    coded = [np.array(["abcd".index(w) for w in t], np.int64) for t in texts]
    for got, words in zip(runs.find_runs(coded, 4), texts):
        assert [tuple(r) for r in got.tolist()] == slow_runs(words)


def test_words_shared_with_the_next_text_are_no_run():
    first = np.arange(450)
    second = np.append(first[350:], np.arange(450, 750))
    assert [r.tolist() for r in runs.find_runs([first, second], 750)] == [[], []]


def test_documents(spark, odd_docs):
    verse = "row row row your boat gently down the stream"
    rows = [(1, " ".join([verse] * 4) + "\nthe end"), (2, verse), (3, None), (4, "la " * 30 + verse), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(docs).collect()}
    assert got == {1: ([(0, 36, 9)], verse + " the end"), 2: ([], verse), 3: ([], ""),
                   4: ([(0, 30, 1)], "la " + verse), None: ([], "x")}
    best = {r.doc_id: tuple(r)[1:6] for r in runs.run_summary(docs).collect()}
    assert best[1] == (1, 0, 36, 9, 4000) and best[2] == (0, None, None, None, None) and best[4][4] == 30000
    assert len(runs.run_summary(odd_docs).collect()) == odd_docs.count()
    assert runs.run_summary(odd_docs.limit(0)).collect() == []
