"""Token alignment against a comparison of all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from surveyspark.llm import alignment
from surveyspark.llm.bpe import byte_letters


def slow_tokens(text):
    """(id, start, end) of each token by both tokenizers, or nothing."""
    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    b = [(i, piece(second.id_to_piece(i))) for i in second.encode(text)]
    placed = []
    for tokens in (a, b):
        if not text or b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        placed.append([(i, e - len(t), e) for (i, t), e in zip(tokens, ends)])
    return placed


def slow_statistics(rows):
    found = {i: slow_tokens(t or "") for i, t in rows}
    links = {i: [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for i, (a, b) in found.items()}
    counts = Counter(p for pairs in links.values() for p in set(pairs))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    out = []
    for i, (a, b) in found.items():
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(t) for t, _, e in side if low < e <= high) for side in (a, b))
                  for low, high in zip([0, *common], common)]
        out.append((i, len(a), len(b), len(groups), len(links[i]),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
                    sum(counts[p] == highest[p[0]] for p in links[i]), sum(counts[p] for p in links[i])))
    return sorted(out)


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = (rng.random(s) < 0.3 for s in ((6, 9), (9, 5)))
        sparse = [alignment.Csr(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
        for right, dense in ((sparse[1], b), (sparse[1].transposed().transposed(), b)):
            got, want = sparse[0].times(right), a.astype(int) @ dense
            full = np.zeros_like(want)
            full[got.rows(), got.columns] = got.values
            assert (full == want).all()


def test_statistics_equal_the_comparison_of_all_pairs(spark, odd_texts):
    texts = odd_texts + ["<s> </s> <unk>", "▁ marks", "tab\tand  two", "á naïve", "\x00"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, a int").repartition(3)
    assert sorted(tuple(r) for r in alignment.alignment_statistics(docs).collect()) == slow_statistics(rows)


def test_links(spark):
    docs = spark.createDataFrame([(1, "neighbourhoods are odd"), (2, None)], "doc_id long, text string")
    full, empty = alignment.token_links(docs).orderBy("doc_id").collect()
    a, b = slow_tokens("neighbourhoods are odd")
    assert [(x.a, x.b, x.n) for x in full.overlaps] == [
        (i, j, n) for i, x in enumerate(a) for j, y in enumerate(b) if (n := min(x[2], y[2]) - max(x[1], y[1])) > 0]
    assert full.a == [x[0] for x in a] and {(x.a, x.b) for x in full.groups} >= {(x.a, x.b) for x in full.overlaps}
    assert list(empty[1:]) == [[], [], [], []]


def test_odd_rows(spark, odd_docs):
    assert len(alignment.alignment_statistics(odd_docs).collect()) == odd_docs.count()
    assert alignment.alignment_statistics(odd_docs.limit(0)).collect() == []
