"""Document quality by attention over passages, learnt from labels of whole documents.

A bad passage can hide in a long, otherwise good document, and only documents
have labels. So every passage is encoded on its own, a gate learns how much
each passage matters, and the weighted mean of the encodings gets the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.bytesets import SPACE, SpanHashes, utf8, words
from surveyspark.llm.labels import held_out, training_sample
from surveyspark.sources.tables import read_table

SAMPLE = 6_000  # labelled documents to learn from, at most
PASSAGE = 50  # words in a passage
_KINDS = 8
_CHUNK = 256 << 10  # bytes described at once
INPUTS = _KINDS * _KINDS + 6


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: other, space, line break, lower, upper, digit, sentence punctuation, beyond ASCII."""
    kinds = np.zeros(256, np.int64)
    kinds[SPACE] = 1
    kinds[ord("\n")] = 2
    kinds[ord("a"):ord("z") + 1] = 3
    kinds[ord("A"):ord("Z") + 1] = 4
    kinds[ord("0"):ord("9") + 1] = 5
    kinds[[ord(c) for c in ".,;:?'\"()-"]] = 6
    kinds[128:] = 7
    return kinds


KINDS = _byte_kinds()


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features, document index) of every passage of the texts.

    A passage is up to 50 words of one text. Its features are the shares of
    neighbouring byte kinds, the shares of repeated and of doubled words, word
    length, and length. A text without words is one passage without content.
    """
    raw, bounds = utf8(texts)
    w = words(raw, bounds)
    n = len(texts)
    per = np.bincount(w.text, minlength=n)
    first_word = np.concatenate([[0], np.cumsum(per)])
    blocks = np.maximum(1, -(-per // PASSAGE))
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    total = int(first_block[-1])
    block = first_block[w.text] + (np.arange(len(w.text)) - first_word[w.text]) // PASSAGE
    size = np.bincount(block, minlength=total)
    out = np.zeros((total, INPUTS), np.float32)
    if len(raw) and len(block):
        heads = np.flatnonzero(np.diff(block, prepend=-1))
        edge = np.zeros(len(raw), np.int64)
        edge[w.starts[heads]] = np.diff(block[heads], prepend=0)
        of_byte = np.cumsum(edge)
        kind = KINDS[raw]
        pairs = np.bincount((of_byte[:-1] * _KINDS + kind[:-1]) * _KINDS + kind[1:], minlength=total * _KINDS ** 2)
        pairs = pairs[:total * _KINDS ** 2].reshape(total, -1)
        out[:, :_KINDS ** 2] = pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True))
        h = SpanHashes(raw)(w.starts, w.ends)
        again = np.zeros(total)
        np.add.at(again, block[1:][(h[1:] == h[:-1]) & (block[1:] == block[:-1])], 1)
        order = np.lexsort((h, block))
        hb, bb = h[order], block[order]
        repeated = np.bincount(bb[1:][(hb[1:] == hb[:-1]) & (bb[1:] == bb[:-1])], minlength=total)
        length = np.bincount(block, weights=w.ends - w.starts, minlength=total)
        some = np.maximum(1, size)
        out[:, -6] = again / some
        out[:, -5] = repeated / some
        out[:, -4] = length / some / 10
    out[:, -3] = np.log1p(size) / 4
    out[:, -2] = size == 0
    out[:, -1] = np.log1p(np.repeat(per, blocks)) / 8
    return out, np.repeat(np.arange(n), blocks)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


@dataclass
class QualityModel:
    """Encoder, gated attention and output weights, with the scaling of the inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All intermediate values for passages grouped by document; ``starts`` is each document's first."""
        p = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        t, g = np.tanh(h @ p["value"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        a = (t * g) @ p["attend"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(_sums(a, starts), sizes)
        z = _sums(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "sizes": sizes,
                "p": 1 / (1 + np.exp(-np.clip(z @ p["out"] + p["out_bias"], -30, 30)))}

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over documents."""
        p, f = self.weights, self.forward(x, starts)
        d = (f["p"] - y) / len(y)
        dz = np.repeat(d[:, None] * p["out"], f["sizes"], axis=0)
        dh = f["a"][:, None] * dz
        da = (f["h"] * dz).sum(axis=1)
        da = f["a"] * (da - np.repeat(_sums(f["a"] * da, starts), f["sizes"]))
        dt = da[:, None] * p["attend"] * f["g"] * (1 - f["t"] ** 2)
        dg = da[:, None] * p["attend"] * f["t"] * f["g"] * (1 - f["g"])
        dh += dt @ p["value"].T + dg @ p["gate"].T
        dh *= 1 - f["h"] ** 2
        return {"encode": f["x"].T @ dh, "encode_bias": dh.sum(axis=0), "value": f["h"].T @ dt,
                "gate": f["h"].T @ dg, "attend": (f["t"] * f["g"]).T @ da, "out": f["z"].T @ d,
                "out_bias": d.sum(keepdims=True)}

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts, empty and NULL ones included."""
        lengths = np.diff(utf8(texts)[1])
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // _CHUNK, prepend=0))
        scores = []
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            if a < b:
                x, document = passages(texts.slice(a, b - a))
                scores.append(self.forward(x, np.flatnonzero(np.diff(document, prepend=-1)))["p"])
        return np.concatenate(scores) if scores else np.zeros(0)


def fit(x: np.ndarray, document: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 3000,
        batch: int = 128, decay: float = 1e-4, seed: int = 1) -> QualityModel:
    """Train on passages ``x`` of documents with labels ``y`` by Adam; the same input gives the same model."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], hidden), "encode_bias": (hidden,), "value": (hidden, hidden // 2),
              "gate": (hidden, hidden // 2), "attend": (hidden // 2,), "out": (hidden,), "out_bias": (1,)}
    weights = {k: rng.normal(0, 0 if "bias" in k else s[0] ** -0.5, s) for k, s in shapes.items()}
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, weights)
    first = np.flatnonzero(np.diff(document, prepend=-1))
    sizes = np.diff(np.append(first, len(x)))
    m, v = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(y), min(batch, len(y)))
        starts = np.concatenate([[0], np.cumsum(sizes[pick])[:-1]])
        rows = np.repeat(first[pick] - starts, sizes[pick]) + np.arange(sizes[pick].sum())
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in model.gradients(x[rows], starts, y[pick]).items():
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.99 * v[k] + 0.01 * g ** 2
            weights[k] -= rate * (m[k] / (1 - 0.9 ** step) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
                                  + decay * weights[k])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = SAMPLE) -> QualityModel:
    """Fit the model on at most ``limit`` labelled documents outside the held-out fold.

    Each document contributes all of its passages, since any of them can be the
    reason for its label. The driver receives numbers that describe them, not texts.
    Without any labels, every text scores one half.
    """
    def described(batches):
        for batch in batches:
            x, document = passages(batch.column("text"))
            found = [x[a:b] for a, b in zip(*(np.searchsorted(document, range(batch.num_rows), side=s)
                                              for s in ("left", "right")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([p.tobytes() for p in found])],
                ["doc_id", "label", "passages"])

    sample = training_sample(docs, labels, label, limit).select(F.col("doc_id").cast("long"), "text", "label")
    rows = sorted(sample.mapInArrow(described, "doc_id long, label int, passages binary").collect())
    if not rows:
        return fit(np.zeros((2, INPUTS)), np.arange(2), np.array([0.0, 1.0]), steps=0)
    each = [np.frombuffer(r["passages"], np.float32).reshape(-1, INPUTS) for r in rows]
    return fit(np.concatenate(each), np.repeat(np.arange(len(each)), [len(p) for p in each]),
               np.array([r["label"] for r in rows], float))


def quality(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts), pa.float64()), "double")(text.cast("string"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and decision, learnt from the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)))
