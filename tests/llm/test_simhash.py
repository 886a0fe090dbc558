"""Near copies against a comparison of every pair of fingerprints, on texts made up here."""

from __future__ import annotations

import random

import xxhash

from surveyspark.llm import simhash
from surveyspark.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(marks):
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    for a in marks:
        for b in marks:
            if bin(a ^ b).count("1") <= 2:
                root[find(a)] = find(b)
    return {m: find(m) for m in marks}


def test_fingerprints_and_groups_equal_the_pairwise_result(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "gamma", "delta", "x y", " "]
    texts = [None, "", " \n\t", "One", "one", "Two words", "a\x1cb c", "A  b\nC", "a b c"]
    for _ in range(40):
        base = [rng.choice(vocabulary) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 150))]
        for _ in range(rng.randrange(1, 5)):
            base = base[:]
            base[rng.randrange(len(base))] = "edit"
            texts.append(rng.choice([" ", "\n", "  "]).join(base))
    ids = rng.sample(range(10_000), len(texts))
    rows = [(i, t, "other", 1) for i, t in zip(ids, texts)] + [(ids[5], texts[5], None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n int")
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_copies(docs).collect()]
    marks = {i: slow_fingerprint(t) for i, t, _, _ in rows}
    root = slow_components(set(marks.values()))
    least = {}
    for i, m in marks.items():
        least[root[m]] = min(i, least.get(root[m], i))
    assert sorted(got) == sorted((i, marks[i], least[root[marks[i]]]) for i, _, _, _ in rows)


def test_full_blocks_connect_the_same_fingerprints(spark, monkeypatch):
    rng = random.Random(5)
    marks = {0}
    while len(marks) < 150:
        m = rng.choice(sorted(marks))
        for _ in range(rng.randrange(1, 5)):
            m ^= 1 << rng.randrange(64)
        marks.add(m)
    frame = spark.createDataFrame([(m - 2**64 if m >> 63 else m,) for m in marks], "fingerprint long")
    want = slow_components(marks)
    classes = {frozenset(m for m in marks if want[m] == r) for r in want.values()}
    for pairwise in (1, 20, 1000):
        monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
        found = {r.node % 2**64: r.root for r in connected_components(simhash.close_links(frame)).collect()}
        roots = {m: found.get(m, m) for m in marks}
        assert {frozenset(m for m in marks if roots[m] == r) for r in roots.values()} == classes


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_copies(docs).collect() == []


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 300)], "u long, v long")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(301)}
