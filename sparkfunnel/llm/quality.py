"""Text quality by attention-based multiple-instance learning.

Only whole documents are labelled, but bad text may fill just a part of one.  A document is therefore
a bag of passages of ``PASSAGE_WORDS`` words.  Each passage is encoded from its letter statistics and
word repetition; a gated attention network learns from the document labels how much each passage
counts, and the score comes from the weighted mean of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.functions import keyed_uniform
from sparkfunnel.llm.arrays import UNCASED, blocks, words
from sparkfunnel.llm.language import in_training

PASSAGE_WORDS = 100
#: Every byte's letter: capitals, digits and bytes beyond ASCII are one letter each, all others stand alone.
_LETTER = np.unique(["é" if b >= 0x80 else "A" if chr(b).isupper() else "0" if chr(b).isdigit() else chr(b) for b in range(256)],
                    return_inverse=True)[1]
_LETTERS = 1 + _LETTER.max()
#: Coarse kinds of bytes for pairs: lower case, capital, digit, space, sign, beyond ASCII.
_KIND = np.array([5 if b >= 0x80 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if chr(b).isspace() else 4 for b in range(256)])
_KINDS = 6
FEATURES = _LETTERS + _KINDS**2 + 3


def passages(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, features, bag edges)`` for blocks of texts; a row's passages are
    ``features[edges[row]:edges[row + 1]]``, none for a text without words."""
    for start, end, data, at in blocks(column):
        found = words(data, at, codes=UNCASED)
        number = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], np.diff(found.first))
        first = np.flatnonzero(number % PASSAGE_WORDS == 0)
        edges = np.searchsorted(first, found.first)
        if not len(first):
            yield start, end, np.zeros((0, FEATURES), np.float32), edges
            continue
        sizes = np.diff(np.append(first, len(number)))
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(found.starts[first], len(data))))
        data = data[found.starts[first[0]]:]
        count = lambda code, kinds, which: np.bincount(which * kinds + code, minlength=len(first) * kinds).reshape(len(first), kinds)
        letters = count(_LETTER[data], _LETTERS, owner)
        kind = _KIND[data]
        pairs = count(kind[:-1] * _KINDS + kind[1:], _KINDS**2, owner[:-1])
        of_word = np.repeat(np.arange(len(first)), sizes)
        same = np.append(False, (found.hashes[1:] == found.hashes[:-1]) & (of_word[1:] == of_word[:-1]))
        distinct = np.bincount((np.unique(np.stack([of_word.astype(np.uint64), found.hashes]), axis=1)[0]).astype(np.int64), minlength=len(first))
        length = np.bincount(of_word, found.ends - found.starts, len(first)) / sizes
        bytes_in = np.maximum(letters.sum(1, keepdims=True), 1)
        yield start, end, np.hstack([
            np.sqrt(letters / bytes_in), np.sqrt(pairs / bytes_in), (np.bincount(of_word, same, len(first)) / sizes)[:, None],
            (distinct / sizes)[:, None], np.log1p(length)[:, None]]).astype(np.float32), edges


class AttentionModel(NamedTuple):
    """Feature scaling and weights: encoder, attention and its gate, and the output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def scores(self, features: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The score of each bag; a bag without passages gets the score of the bias alone."""
        return _forward(self.weights, (features - self.mean) / self.scale, edges)["p"]


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[edges[1:]] - total[edges[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
    bag = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
    energy = np.exp(np.clip((t * g) @ w["weigh"], -30, 30))
    a = energy / _sums(energy, edges)[bag]
    z = _sums(a[:, None] * h, edges)
    return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["bias"])}


def fit_attention(features: np.ndarray, edges: np.ndarray, labels: np.ndarray, hidden: int = 16, steps: int = 250,
                  rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """Fit by gradient descent (Adam) on the log loss, both labels weighing the same."""
    mean, scale = features.mean(0), features.std(0) + 1e-3
    x = (features - mean) / scale
    rng = np.random.default_rng(7)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    w = {"encode": draw(x.shape[1], hidden), "encode_bias": np.zeros(hidden), "attend": draw(hidden, hidden), "gate": draw(hidden, hidden),
         "weigh": draw(hidden), "out": draw(hidden), "bias": np.zeros(())}
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
    weight = 0.5 / np.maximum(share, 1e-9) / len(labels)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = _forward(w, x, edges)
        bag, h, t, g, a = (f[k] for k in ("bag", "h", "t", "g", "a"))
        ds = (f["p"] - labels) * weight
        dz = ds[:, None] * w["out"]
        da = (dz[bag] * h).sum(1)
        de = a * (da - _sums(a * da, edges)[bag])
        dt = de[:, None] * w["weigh"] * g * (1 - t * t)
        dg = de[:, None] * w["weigh"] * t * g * (1 - g)
        dx = (a[:, None] * dz[bag] + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - h * h)
        slope = {"encode": x.T @ dx, "encode_bias": dx.sum(0), "attend": h.T @ dt, "gate": h.T @ dg, "weigh": (t * g).T @ de,
                 "out": f["z"].T @ ds, "bias": ds.sum()}
        for k in w:
            d = slope[k] + decay * w[k]
            first[k] = 0.9 * first[k] + 0.1 * d
            second[k] = 0.999 * second[k] + 0.001 * d * d
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def _same_for_all(labels: np.ndarray) -> AttentionModel:
    """A model that scores every text with the mean label, or one half without labels."""
    share = labels.mean() if len(labels) else 0.5
    shapes = {"encode": (FEATURES, 1), "encode_bias": 1, "attend": (1, 1), "gate": (1, 1), "weigh": 1, "out": 1}
    bias = np.log(np.maximum(share, 1e-15)) - np.log(np.maximum(1 - share, 1e-15))
    return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), {k: np.zeros(v) for k, v in shapes.items()} | {"bias": bias})


def learn_quality(docs: DataFrame, labels: DataFrame, docs_per_label: int = 2000, passages_per_doc: int = 200) -> AttentionModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality`` 0 or 1).

    About ``docs_per_label`` documents of each label are used, picked by a hash of their id, and of each at most
    ``passages_per_doc`` passages, evenly spaced.  Their statistics are brought to the driver, where the
    small network is fitted.  Without texts of both labels every text gets the same score: the label
    that there is, or one half.
    """
    labels = labels.select("doc_id", "quality").where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    share = F.when(F.col("quality") == 1, docs_per_label / sizes.get(1, 1)).otherwise(docs_per_label / sizes.get(0, 1))
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.where(keyed_uniform("doc_id", "quality sample") < share)), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, features, edges in passages(batch.column("text")):
                raw = [features[a:b:max(1, -(-(b - a) // passages_per_doc))].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(start, end - start) for c in ("doc_id", "quality")), pa.array(raw, pa.binary())],
                                                 ["doc_id", "quality", "bag"])

    rows = sample.mapInArrow(encode, "doc_id long, quality int, bag binary").toArrow().sort_by("doc_id")
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows.column("bag").to_pylist()]
    known = rows.column("quality").to_numpy()
    if len(np.unique(known)) < 2 or not any(map(len, bags)):
        return _same_for_all(known)
    return fit_attention(np.concatenate(bags), np.append(0, np.cumsum([len(b) for b in bags])), known)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` for every row of ``doc_id, text``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, features, edges in passages(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), pa.array(shared.value.scores(features, edges))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score`` and ``predicted``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{base}/labels.parquet").where(in_training()))
    return score_quality(docs, model).select("doc_id", (~in_training()).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
