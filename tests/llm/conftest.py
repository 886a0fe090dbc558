"""Comparisons shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: missing, empty, repeated, with odd white space, long, and in several scripts."""
    rng = random.Random(11)
    words = ["alpha", "Beta", "gamma.", "délta", "中文", "x", "<|endoftext|>", "12", "it's", "neighbourhood"]
    texts = [None, "", " ", "\n\n", "one", "one", "a  b\t c \n", " lead", "trail ", "   x", "\x1c y \x85", "🙂" * 50,
             "ab" * 3000, "x" * 5000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 120))) for _ in range(40)]
    shared = " ".join(rng.choice(words) for _ in range(40))
    return texts + [f"start {i} {shared} end {i}" for i in range(5)]


@pytest.fixture
def odd_docs(spark, odd_texts):
    """The texts as documents with repeated and missing ids, NULL columns and a column named like a result."""
    rows = [(None if i == 3 else i // 2 if i < 8 else 100 - i, t, None if i % 7 == 0 else f"s{i % 3}", "clash")
            for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string").repartition(3)
