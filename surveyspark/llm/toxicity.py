"""Toxicity scores from a word classifier that learns to ignore which group a sentence mentions.

A classifier trained on labels alone blames the groups that toxic texts attack.
Here every labelled sentence that mentions a group is repeated with another
group in its place, and training penalises any change of score between the two.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm import simhash
from surveyspark.llm.components import connected_components
from surveyspark.llm.labels import held_out, training_sample
from surveyspark.llm.storage import stored
from surveyspark.sources.tables import read_table

# Terms that may stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"), ("immigrant", "refugee", "native"),
    ("disabled", "deaf", "blind"), ("old", "young"), ("rich", "poor"),
)
SAMPLE = 10_000  # labelled documents to learn from, at most
FEATURES = 300  # words and word beginnings in the model, at most
PREFIXES = (4, 5, 6, 7)  # lengths of word beginnings, which inflected words share
_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_SWAP = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_CACHED = 300_000


def word_features(word: str) -> list[str]:
    """A word, and its beginnings marked with ``*``."""
    return [word] + [f"{word[:n]}*" for n in PREFIXES if len(word) >= n]


def text_features(text: str) -> set[str]:
    return {f for word in set(_WORD.findall(text.lower())) for f in word_features(word)}


def swapped_sentences(text: str) -> list[tuple[str, str]]:
    """Each sentence that mentions a group, with the same sentence about another group."""
    found = [s for s in _SENTENCE.findall(text.lower()) if not _SWAP.keys().isdisjoint(_WORD.findall(s))]
    return [(s, _WORD.sub(lambda m: _SWAP.get(m[0], m[0]), s)) for s in found]


class _Active(dict):
    """Word -> indices of the model's features that it has; filled on demand, of bounded size."""

    def __init__(self, index: dict[str, int]):
        super().__init__()
        self.index = index

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _CACHED:
            self.clear()
        self[word] = found = tuple(self.index[f] for f in word_features(word) if f in self.index)
        return found


@dataclass
class ToxicityModel:
    """Weights of a logistic model on the presence of words and word beginnings."""

    features: list[str]
    weights: np.ndarray
    bias: float

    def score(self, texts) -> list[float]:
        """Scores from 0 to 1 of whole texts; a text without known words, or None, gets the base rate."""
        active = _Active({f: i for i, f in enumerate(self.features)})
        logits = []
        for text in texts:
            found = set().union(*map(active.__getitem__, set(_WORD.findall((text or "").lower()))))
            logits.append(self.bias + sum(self.weights[i] for i in sorted(found)))
        return [float(1 / (1 + np.exp(-x))) for x in logits]


def _presence(rows: list, n: int) -> np.ndarray:
    x = np.zeros((len(rows), n + 1))
    x[:, n] = 1
    for r, active in enumerate(rows):
        x[r, active] = 1
    return x


def fit_logistic(x: np.ndarray, y: np.ndarray, changes: np.ndarray, ridge: float, fairness: float) -> np.ndarray:
    """Newton steps for logistic loss + ridge + fairness * the mean squared score change of ``changes``."""
    n, k = x.shape
    w = np.zeros(k)
    penalty = ridge * np.eye(k)
    penalty[-1, -1] = 1e-6
    if len(changes):
        penalty += fairness * changes.T @ changes / len(changes)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) / n)[:, None]).T @ x + penalty, x.T @ (p - y) / n + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = SAMPLE, ridge: float = 1e-4,
          fairness: float = 1.0) -> ToxicityModel:
    """Fit the classifier on at most ``limit`` labelled documents outside the held-out fold.

    Near copies in the sample, told by their fingerprints, count once, so a
    copied text doesn't make its words look toxic. Spark counts the features; the driver receives only the
    chosen features of each sampled document and solves the small model.
    Without labels of both kinds, every text gets the share of label 1.
    """
    def described(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            pairs = [[{"said": sorted(text_features(a)), "swapped": sorted(text_features(b))}
                      for a, b in swapped_sentences(t)] for t in texts]
            marks = np.array([simhash.fingerprint(t) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(marks.view(np.int64)),
                 pa.array([sorted(text_features(t)) for t in texts], pa.list_(pa.string())),
                 pa.array(pairs, pa.list_(pa.struct({"said": pa.list_(pa.string()),
                                                     "swapped": pa.list_(pa.string())})))],
                ["doc_id", "label", "fingerprint", "features", "pairs"])

    sample = training_sample(docs, labels, label, limit).select(F.col("doc_id").cast("long"), "text", "label")
    texts = stored(sample.mapInArrow(described, "doc_id long, label int, fingerprint long, features array<string>, "
                                                "pairs array<struct<said: array<string>, swapped: array<string>>>"),
                   "labelled_texts")
    copies = connected_components(simhash.close_links(texts.select("fingerprint").distinct()))
    rows = (texts.join(copies, F.col("fingerprint") == F.col("node"), "left")
            .groupBy(F.coalesce("root", "fingerprint").alias("copy"), "label").agg(F.min_by(F.struct("features", "pairs"), "doc_id").alias("d"))
            .select("label", "d.*").checkpoint())
    totals = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 1) / (toxic + clean + 2)
        return ToxicityModel([], np.zeros(0), float(np.log(share / (1 - share))))
    odds = lambda a, n: F.log((a + 0.5) / (F.lit(n) - a + 0.5))
    counts = (rows.select("label", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).filter("t + c >= 3"))
    surprise = F.abs(odds(F.col("t"), toxic) - odds(F.col("c"), clean)) / F.sqrt(
        1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    chosen = [r["feature"] for r in counts.withColumn("z", surprise).filter("z >= 3")
              .orderBy(F.desc("z"), "feature").limit(FEATURES).collect()]
    terms = sorted({f for term in _SWAP for f in word_features(term)} - set(chosen))
    features = chosen + terms
    index = F.create_map(*[F.lit(v) for i, f in enumerate(features) for v in (f, i)])
    return _solve(rows, features, index, ridge, fairness)


def _solve(rows: DataFrame, features: list[str], index: Column, ridge: float, fairness: float) -> ToxicityModel:
    def known(names: Column) -> Column:
        return F.transform(F.array_intersect(names, F.map_keys(index)), lambda f: F.element_at(index, f))

    found = rows.select("label", known(F.col("features")).alias("active"),
                        F.transform("pairs", lambda p: F.struct(known(p["said"]).alias("said"),
                                                                known(p["swapped"]).alias("swapped"))).alias("pairs"))
    data = found.collect()
    n = len(features)
    x = _presence([r["active"] for r in data], n)
    pairs = [p for r in data for p in r["pairs"]]
    changes = _presence([p["said"] for p in pairs], n) - _presence([p["swapped"] for p in pairs], n)
    w = fit_logistic(x, np.array([r["label"] for r in data], float), changes, ridge, fairness)
    used = np.flatnonzero(np.abs(w[:n]) > 1e-9)
    return ToxicityModel([features[i] for i in used], w[used], float(w[n]))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column."""
    score = F.arrow_udf(lambda texts: pa.array(model.score(texts.to_pylist()), pa.float64()), "double")
    return score(text.cast("string"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and decision, learnt from the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))
