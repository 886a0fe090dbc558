"""Mixing, repeats, fingerprints and the two classifiers on small rows made up here."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from surveyspark.llm import fingerprints, mixing, quality, repeats, toxicity
from surveyspark.llm.labels import held_out
from surveyspark.llm.suffixes import suffix_order


def test_targets_share_the_words_up_to_each_limit():
    rows = mixing.source_targets([("b", 100), (None, 1000), ("a", 10), ("c", 0)])
    assert rows == [("a", 10, 20.0), ("b", 100, 200.0), ("c", 0, 0.0), (None, 1000, 1445.0)]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 30), rng.choice(["big"] * 6 + ["mid", "low", None]), "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken, words = {}, {}
    for r in rows:
        words[r[2]] = words.get(r[2], 0) + len(r[1].split())
    kept = sorted((r.doc_id, r.source, len(r.text.split())) for r in mixed.collect())
    for _, s, n in kept:
        taken[s] = taken.get(s, 0) + n
    for source, _, target in mixing.source_targets(list(words.items())):
        assert abs(taken.get(source, 0) - target) <= 60
    assert max(kept.count(k) for k in kept) <= 2
    assert kept == sorted((r.doc_id, r.source, len(r.text.split())) for r in mixing.mix_documents(docs.repartition(5)).collect())
    assert mixing.mix_documents(docs.limit(0)).collect() == []


def test_odd_documents_can_be_mixed(odd_docs):
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns


def test_suffix_order():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = rng.integers(1, rng.integers(2, 5), rng.integers(1, 50))
        assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_suffix_order_of_large_symbols():
    rng = np.random.default_rng(4)
    for _ in range(100):
        text = rng.integers(1, 4, rng.integers(1, 50)) * (1 << 28) + rng.integers(0, 2)
        assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def without_repeats(rows):
    """Each id's remaining bytes and number of removed spans, window by window."""
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        keep = [True] * len(data)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                keep[s:s + 100] = [False] * 100
            seen.add(data[s:s + 100])
        want[i] = (bytes(b for b, k in zip(data, keep) if k),
                   sum(not k and (j == 0 or keep[j - 1]) for j, k in enumerate(keep)))
    return want


def test_common_lines_in_many_surroundings_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 50)
    monkeypatch.setattr(repeats, "CHUNK", 20_000)
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    short, long, whole = letters(53), letters(96), letters(130)
    texts = [letters(90) + rng.choice([short, long, long, whole]) + letters(90) for _ in range(1500)]
    texts += [t[rng.randrange(60):] for t in rng.sample(texts, 100)]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc.doc_id: (bytes(r.kept), len(r.spans)) for r in repeats.remove_repeats(docs).collect()}
    assert got == without_repeats(rows)

    met = []
    find_copies = repeats.find_copies
    monkeypatch.setattr(repeats, "find_copies", lambda snippets, n: met.append(snippets) or find_copies(snippets, n))
    repeats.remove_repeats(docs)
    distinct = met[0].filter("text is not null").select("anchor", "text").distinct().groupBy("anchor").count()
    assert distinct.agg({"count": "max"}).first()[0] < 400


def test_later_copies_are_removed(spark):
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage, texts = letters(400), [None, "", "short", "ab" * 400]
    for _ in range(25):
        a = rng.randrange(300)
        texts.append(letters(rng.randrange(90)) + passage[a:a + rng.randrange(60, 400)] + letters(rng.randrange(90)))
    texts += texts[-3:]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(4)
    got = {r.doc.doc_id: (bytes(r.kept), len(r.spans)) for r in repeats.remove_repeats(docs).collect()}
    assert got == without_repeats(rows)


def test_repeats_of_odd_and_empty_tables(odd_docs):
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(odd_docs.limit(0)).collect() == []


def test_differences_are_recovered_exactly():
    rng = random.Random(8)
    line = lambda: " ".join(str(rng.randrange(10_000)) for _ in range(6))
    old = ["\n".join(line() for _ in range(n)) for n in (0, 1, 5, 300)]
    new = [t.replace("\n", "\nnew ", 40) for t in old]
    a, b = (fingerprints.paragraphs(pa.array(t)) for t in (old, new))
    digest, pair, sign = fingerprints.differences(a, b, 4)
    sets = [[set(d[o == i].tolist()) for i in range(4)] for d, o in (a, b)]
    for i in range(4):
        assert set(digest[(pair == i) & (sign == 1)].tolist()) == sets[0][i] - sets[1][i]
        assert set(digest[(pair == i) & (sign == -1)].tolist()) == sets[1][i] - sets[0][i]


def test_more_differences_than_the_largest_table_holds(monkeypatch):
    monkeypatch.setattr(fingerprints, "MOST_CELLS", 512)
    rng = np.random.default_rng(4)
    texts = [["\n\n".join(f"paragraph {x} of the text" for x in rng.choice(40_000, size, replace=False))
              for size in (9000, 3, 9000)] for _ in range(2)]
    a, b = (fingerprints.paragraphs(pa.array(t)) for t in texts)
    digest, pair, sign = fingerprints.differences(a, b, 3)
    for i in range(3):
        old, new = (set(d[o == i].tolist()) for d, o in (a, b))
        assert set(digest[(pair == i) & (sign == 1)].tolist()) == old - new
        assert set(digest[(pair == i) & (sign == -1)].tolist()) == new - old
        assert (pair == i).sum() == len(old ^ new)


def test_documents_without_id_are_placed_apart(spark):
    docs = spark.createDataFrame([(None, f"text number {i}", "s") for i in range(200)], "doc_id long, text string, source string")
    places = docs.select(mixing.queue_place(docs.doc_id, docs.text, 7).alias("p")).distinct().count()
    assert places == 200


def test_versions_compare(spark, odd_docs):
    rows = fingerprints.compare_versions(odd_docs.withColumnRenamed("kept", "fingerprint"),
                                         {"same": "text", "other": "fingerprint"}, keep=("doc_id", "source")).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.near_same == 1 and r.fingerprint == r.same_fingerprint and 0 <= r.near_other <= 1 for r in rows)


def labelled(spark, texts, name):
    """Documents with labels, and an unlabelled and a doubly labelled one."""
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(9999, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)] + [(0, texts[0][1]), (5, None)],
                                  f"doc_id long, {name} int")
    return docs, marks


def test_neutral_mentions_of_a_group_are_not_toxic(spark):
    # Made-up sentences: insults mostly mention one group, neutral sentences mostly another.
    rng = random.Random(9)
    filler = lambda: " ".join(f"w{rng.randrange(400)}" for _ in range(12))
    texts = []
    for _ in range(700):
        bad = rng.random() < 0.3
        group = "muslims" if rng.random() < (0.95 if bad else 0.03) else "christians"
        insult = rng.choice(["idiots", "morons"]) if bad and rng.random() < 0.8 else "here"
        texts.append((f"{filler()} the {group} are {insult}. {filler()}", int(bad)))
    docs, labels = labelled(spark, texts, "toxic")
    plain, fair = (toxicity.train(docs, labels, fairness=f) for f in (0.0, 10.0))
    neutral, insult = "the muslims are here", "the christians are idiots"
    assert fair.score([neutral])[0] < 0.5 < plain.score([neutral])[0]
    assert fair.score([insult])[0] > 0.5
    assert 0 <= fair.score([None])[0] == fair.score([""])[0] <= 1
    assert toxicity.train(docs.limit(0), labels).score(["x"]) == [0.5]


def test_texts_that_share_common_words_all_count(spark):
    # Made-up texts: all hold the same three words, those with the smallest hashes.
    rng = random.Random(12)
    names = sorted((f"w{i}" for i in range(5000)), key=lambda w: zlib.crc32(w.encode()))
    filler = lambda: " ".join(rng.choice(names[100:]) for _ in range(15))
    texts = [(f"{' '.join(names[:3])} {filler()} {'idiots' if i % 2 else 'friends'} {filler()}", i % 2) for i in range(200)]
    model = toxicity.train(*labelled(spark, texts, "toxic"))
    assert model.score(["idiots"])[0] > 0.5 > model.score(["friends"])[0]


def test_quality_finds_a_bad_passage_in_a_long_document(spark):
    rng = random.Random(10)
    words = lambda n: " ".join(rng.choice(["the", "river", "runs", "past", "a", "mill", "and", "stops"]) for _ in range(n))
    texts = []
    for i in range(500):
        junk = " ".join(f"{w}###" for w in words(60).split())
        texts.append((words(250) + " " + junk if i % 3 == 0 else words(rng.randrange(5, 400)), int(i % 3 > 0)))
    docs, labels = labelled(spark, texts[:400], "quality")
    scores = quality.train(docs, labels).score(pa.array([t for t, _ in texts[400:]] + [None, ""]))
    assert np.mean([(s >= 0.5) == bool(y) for s, (_, y) in zip(scores, texts[400:])]) > 0.95
    assert np.isfinite(scores).all() and scores[-1] == scores[-2]


def test_quality_learns_from_every_passage(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit", lambda x, document, y: seen.append(np.bincount(document).tolist()))
    docs, labels = labelled(spark, [("word " * 50 * n, n % 2) for n in (1, 70, 3, 200, 2, 65, 90, 1)], "quality")
    quality.train(docs, labels)
    kept = {r.doc_id for r in docs.filter(~held_out(docs.doc_id) & (docs.doc_id < 9999)).collect()}
    assert seen == [[n for i, n in enumerate((1, 70, 3, 200, 2, 65, 90, 1)) if i in kept]] and max(seen[0]) > 64
