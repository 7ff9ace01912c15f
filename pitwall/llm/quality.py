"""Quality scores of texts from word vectors and a small neural network.

Word vectors come from random indexing: each word has a fixed sparse random index vector, made from
its hash, and its context vector is the sum of the index vectors of the words beside it in the training
texts. A document is the mean of its words' vectors, with the lengths of those means and a few shares such as that of
distinct words. A network with one hidden layer turns that into a log-odds, which a temperature fitted on texts apart
from the training ones turns into a probability.

The model is trained on at most ``SAMPLE`` labelled documents. Spark computes their vectors, and the driver receives a fixed
number of numbers for each. Scoring is a map over all documents, with the model broadcast; its size is fixed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.frames import save, text_bytes, word_blocks

SAMPLE = 8_000
VOCABULARY = 8192
WIDTH = 48
HIDDEN = 32
SIGNS = 4  # non-zero entries of an index vector
SHARES = 6
CHECKED = 5  # of so many labelled texts, one serves to fit the temperature
CACHED_WORDS = 300_000


def index_vector(word: bytes) -> np.ndarray:
    """The sparse random vector that stands for a word."""
    bits, vector = xxhash.xxh3_64_intdigest(word), np.zeros(WIDTH, np.float32)
    for _ in range(SIGNS):
        vector[(bits >> 1) % WIDTH] += 1 if bits & 1 else -1
        bits >>= 16
    return vector


def shape(word: bytes) -> bytes:
    """The kind of a word: its case and its last sign, if it ends in one."""
    case = b"A" if word.isupper() and len(word) > 1 else b"T" if word[:1].isupper() else b"a"
    return b"\0" + case + (word[-2:] if word[-1:] < b"0" or b":" <= word[-1:] <= b"@" or b"[" <= word[-1:] <= b"`" or b"{" <= word[-1:] <= b"~" else b"")


class WordVectors(dict):
    """Word -> its row in ``table``: its context vector beside that of its shape. All words without a context vector that
    have one shape share a row. The first row is zero, for words whose shape has no context vector either."""

    def __init__(self, contexts: dict[bytes, np.ndarray]):
        super().__init__()
        self.contexts, self.rows, self.table = contexts, {}, np.zeros((len(contexts) + 1, 2 * WIDTH), np.float32)

    def __missing__(self, word: bytes) -> int:
        kind = shape(word)
        unit = word if word in self.contexts else kind
        if unit not in self.contexts:
            row = 0
        elif (row := self.rows.get(unit)) is None:
            row = self.rows[unit] = len(self.rows) + 1
            self.table[row, :WIDTH] = self.contexts[word] if unit is word else 0
            self.table[row, WIDTH:] = self.contexts.get(kind, 0)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = row
        return row

    def pool(self, text: bytes) -> np.ndarray:
        """What the network sees of a text."""
        total, n, repeats, letters, distinct = np.zeros(2 * WIDTH), 0, 0, 0, 0
        for block in word_blocks(text):
            if words := block.split():
                counts = np.bincount(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
                used = np.flatnonzero(counts)
                total += counts[used].astype(np.float32) @ self.table[used]
                n, letters, distinct = n + len(words), letters + len(block), distinct + len(set(words))
                repeats += sum(map(eq, words, islice(words, 1, None)))
        mean = total / max(n, 1)
        norms = np.linalg.norm(mean[:WIDTH]), np.linalg.norm(mean[WIDTH:])
        return np.concatenate([mean, norms, [repeats / max(n, 1), distinct / max(n, 1), letters / max(n, 1) / 10, np.log1p(n) / 10]]).astype(np.float32)


@dataclass
class Network:
    """log-odds = tanh((x - mean) / scale @ w1 + b1) @ w2 + b2, over a temperature."""
    contexts: dict[bytes, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(x) / self.temperature, -30, 30)))


def train_network(contexts: dict[bytes, np.ndarray], x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 7) -> Network:
    """Fit by Adam on mini-batches, both labels with equal weight in the gradient's direction but not in the
    bias; then fit the temperature on every ``CHECKED``-th text."""
    rng = np.random.default_rng(seed)
    checked = np.arange(len(y)) % CHECKED == 0 if len(y) >= 10 * CHECKED else np.zeros(len(y), bool)
    tx, ty = x[~checked], y[~checked]
    net = Network(contexts, tx.mean(0), tx.std(0) + 1e-3, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
                  np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), float(np.log((ty.sum() + 1) / (len(ty) - ty.sum() + 1))))
    inputs, steps = (tx - net.mean) / net.scale, 0
    parameters = [net.w1, net.b1, net.w2, np.array([net.b2])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(ty)), max(1, len(ty) // 128)):
            w1, b1, w2, b2 = parameters
            hidden = np.tanh(inputs[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - ty[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            gradients = inputs[rows].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)
            steps += 1
            for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.005 * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-8)
    net.b2 = float(parameters[3][0])
    if checked.any():
        odds, labels = net.odds(x[checked]), y[checked]
        loss = lambda t: np.logaddexp(0, np.where(labels > 0, -odds, odds) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Texts with their labels: all labelled documents, or ``limit`` of them chosen by a hash. Only the
    chosen ids are sent to the tasks that read the texts."""
    chosen = (labels.select(F.col("doc_id").alias("_id"), "label").dropna().dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")


def context_vectors(sample: DataFrame) -> dict[bytes, np.ndarray]:
    """Context vectors of the sample's most frequent words and shapes, scaled to the length of an index vector."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                words = text.split()
                counts.update(words)
                counts.update(map(shape, words))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    top = (sample.mapInArrow(frequent, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(VOCABULARY).collect())
    numbers = {bytes(r["word"]): i for i, r in enumerate(top)}
    index = np.stack([index_vector(w) for w in numbers] or [np.zeros(WIDTH)]).astype(np.float32)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(numbers) + 1, WIDTH), np.float32)
        padded = np.concatenate([index, np.zeros((1, WIDTH), np.float32)])
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                words = text.split()
                for units in (words, [shape(w) for w in words]):
                    ids = np.array([numbers.get(w, -1) for w in units], np.int64)
                    np.add.at(sums, ids[1:], padded[ids[:-1]])
                    np.add.at(sums, ids[:-1], padded[ids[1:]])
        yield pa.RecordBatch.from_arrays([pa.array([sums[:-1].tobytes()], pa.binary())], names=["sums"])

    parts = sample.coalesce(8).mapInArrow(gather, "sums binary").collect()
    total = sum((np.frombuffer(r["sums"], np.float32).reshape(-1, WIDTH) for r in parts), np.zeros((len(numbers), WIDTH)))
    total = total / (np.linalg.norm(total, axis=1, keepdims=True) + 1e-9) * SIGNS ** 0.5
    return {w: (total[i] + index[i]).astype(np.float32) for w, i in numbers.items()}


def train_quality_model(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> Network:
    """``labels``: doc_id and ``label`` (0 or 1). Without labels, or with one kind of them only, every text has that kind's
    smoothed share as its score."""
    sample = save(labelled_sample(docs, labels, limit), "sample")
    contexts = context_vectors(sample)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = WordVectors(contexts)
        for batch in batches:
            pooled = [vectors.pool(t).tobytes() for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pooled, pa.binary()), batch.column("label")], names=["doc_id", "x", "label"])

    rows = sample.selectExpr("cast(doc_id as long) doc_id", "text", "cast(label as double) label").mapInArrow(pool, "doc_id long, x binary, label double").collect()
    rows.sort(key=lambda r: (xxhash.xxh3_64_intdigest(str(r["doc_id"])), r["doc_id"], r["x"]))
    y = np.array([r["label"] for r in rows])
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in rows] or [np.zeros(2 * WIDTH + SHARES, np.float32)])
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return Network(contexts, x[0] * 0, x[0] * 0 + 1, np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    return train_network(contexts, x, y)


def with_quality(docs: DataFrame, model: Network, out: str = "score") -> DataFrame:
    """Add ``out``: the probability that the text, read whole, is good. Null texts count as empty. Only the text is looked
    at; a column named ``out`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = shared.value
        pool = WordVectors(net.contexts).pool
        for batch in texts:
            x = np.stack([pool((t or "").encode()) for t in batch]) if len(batch) else np.zeros((0, len(net.mean)))
            yield pd.Series(net.probability(x))

    return docs.withColumn(out, score("text"))
