"""Masked pseudo-likelihood of texts under a small bidirectional language model.

The model predicts each word from the classes of the words around it, ``REACH`` on either side. A word's class is a hash of it, written as two digits.
A network with one hidden layer gives a probability to every first digit, and to every second one after the word's first. A word has its share of its
class's probability: how often it occurs in the corpus, of all words in the class.
A text's score is the sum of the log-probabilities of all its words, each hidden from the model in its turn.

The table of word counts grows with the corpus. Its ``FREQUENT`` first words go to every task; the others are joined by key.

Training goes over the whole corpus in rounds. Each task starts from the same weights, learns from every word of all its
documents by gradient descent in numpy, and returns its weights; Spark averages them, weighted by the words seen. The driver
receives one set of weights a round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.frames import save, text_bytes
from pitwall.llm.shingles import word_hashes

DIGITS = 32
CLASSES = DIGITS ** 2  # and one more for what is beyond the ends of a text
REACH = 2
HIDDEN = 32
ROUNDS = 2
BATCHES = 256, 2048  # words in a step: few at first, more as a task has seen more
SLICE = 128
BLOCK_WORDS = 1 << 14  # texts are put together up to so many words, which are then learned in random order
RATE = 0.1
LIMITS = {"output": 1.5, "first": 10.0, "second": 10.0}  # of a weight's size; they keep exp(score) within 32-bit floats
FREQUENT = 1 << 16
FINE = 1 << 30  # logarithms are added up as whole numbers of this fraction, so that their order doesn't matter
OFFSETS = np.array([[i] for i in range(-REACH, REACH + 1) if i])
ROWS = np.arange(len(OFFSETS))[:, None] * (CLASSES + 1)  # each offset has rows of its own in "context"
SHAPES = {"context": (len(OFFSETS) * (CLASSES + 1), HIDDEN), "inner": (HIDDEN,), "output": (HIDDEN, 2 * DIGITS), "first": (DIGITS,), "second": (DIGITS, DIGITS)}


class Model(NamedTuple):
    weights: dict[str, np.ndarray]
    counts: DataFrame  # word (its hash) and n, for every word of the corpus


def words_of(text: bytes) -> np.ndarray:
    """Hashes of a text's words, in lower case."""
    return word_hashes(text.lower()).view(np.int64)


def classes(words: np.ndarray) -> np.ndarray:
    """Classes of a text's words, with the ends marked."""
    ends = np.full(REACH, CLASSES, np.int16)
    return np.concatenate([ends, (words % CLASSES).astype(np.int16), ends])


def hash_texts(docs: DataFrame) -> DataFrame:
    """``words``, the 64-bit hashes of each text's words, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([words_of(t).tobytes() for t in text_bytes(batch.column(0))], pa.binary())], names=["words"])

    return docs.select("text").mapInArrow(run, "words binary")


def hashes_in(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(words, np.int64) for words in text_bytes(batch.column(0)))


def count_words(hashed: DataFrame) -> DataFrame:
    """word and n for every distinct word of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := list(hashes_in(batch)):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(found), return_counts=True)], names=["word", "n"])

    return hashed.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def first_weights(seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {k: (rng.normal(0, 0.1, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in SHAPES.items()}


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, ``SLICE`` rows at a time. Larger products start threads, which cost a task on one core several times the work itself."""
    result = np.empty((len(a), b.shape[1]), np.float32)
    for i in range(0, len(a), SLICE):
        np.matmul(a[i:i + SLICE], b, out=result[i:i + SLICE])
    return result


def transposed_times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b``, likewise."""
    result = np.zeros((a.shape[1], b.shape[1]), np.float32)
    for i in range(0, len(a), SLICE):
        result += a[i:i + SLICE].T @ b[i:i + SLICE]
    return result


def add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``total`` that ``rows`` names. As complex numbers, two weights go at once."""
    width = total.shape[1] // 2
    places = (rows * width)[:, None] + np.arange(width)
    np.add.at(total.view(np.complex64).reshape(-1), places.reshape(-1), values.view(np.complex64).reshape(-1))


def predict(weights: dict[str, np.ndarray], near: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer and scores for words that the model doesn't see, from the rows of what is near them: the scores of all first digits, then of all
    second digits after the word's own first. A digit's probability is its share of the exponentials of all scores."""
    hidden = weights["context"].take(near[0], axis=0)
    for rows in near[1:]:
        hidden += weights["context"].take(rows, axis=0)
    hidden += weights["inner"]
    np.tanh(hidden, out=hidden)
    scores = times(hidden, weights["output"])
    scores[:, :DIGITS] += weights["first"]
    scores[:, DIGITS:] += weights["second"].take(first, axis=0)
    return hidden, scores


def log_probability(weights: dict[str, np.ndarray], words: np.ndarray, places: np.ndarray) -> float:
    """Sum of the log-probabilities of the classes at ``places``."""
    first, second = np.divmod(words[places], DIGITS)
    _, scores = predict(weights, words[places + OFFSETS] + ROWS, first)
    each = np.arange(len(places))
    own = scores[each, first].sum(dtype=np.float64) + scores[each, DIGITS + second].sum(dtype=np.float64)
    np.exp(scores, out=scores)
    return float(own - np.log(scores.reshape(-1, 2, DIGITS).sum(axis=2)).sum(dtype=np.float64))


def learn(weights: dict[str, np.ndarray], squares: dict[str, np.ndarray], words: np.ndarray, places: np.ndarray) -> None:
    """One step of gradient descent, with rates that shrink as gradients add up."""
    first, second = np.divmod(words[places], DIGITS)
    near, each = words[places + OFFSETS] + ROWS, np.arange(len(places))
    hidden, scores = predict(weights, near, first)
    error = np.exp(scores, out=scores)
    shares = error.reshape(-1, 2, DIGITS)
    shares /= shares.sum(axis=2, keepdims=True) * len(places)
    error[each, first] -= 1 / len(places)
    error[each, DIGITS + second] -= 1 / len(places)
    back = times(error, weights["output"].T)
    back *= 1 - hidden * hidden
    gradients = {"context": np.zeros(SHAPES["context"], np.float32), "inner": back.sum(0), "output": transposed_times(hidden, error),
                 "first": error[:, :DIGITS].sum(0), "second": np.zeros(SHAPES["second"], np.float32)}
    for rows in near:
        add_rows(gradients["context"], rows, back)
    add_rows(gradients["second"], first.astype(np.int64), np.ascontiguousarray(error[:, DIGITS:]))
    for k, g in gradients.items():
        squares[k] += g * g
        g /= np.sqrt(squares[k])
        g *= RATE
        weights[k] -= g
    for k, limit in LIMITS.items():
        np.clip(weights[k], -limit, limit, out=weights[k])


def learn_block(weights: dict[str, np.ndarray], squares: dict[str, np.ndarray], texts: list[np.ndarray], number: int, seen: int) -> None:
    """Learn from every word of ``texts`` once, in random order and batches of nearly equal size. ``seen`` words have come in this round so far."""
    words = np.concatenate(texts)
    places = np.random.default_rng([number, seen]).permutation(np.flatnonzero(words != CLASSES))
    for batch in np.array_split(places, -(-len(places) // int(np.clip(seen // 64, *BATCHES)))):
        learn(weights, squares, words, batch)


def train(docs: DataFrame, rounds: int = ROUNDS) -> Model:
    """A model of all texts."""
    hashed = save(hash_texts(docs), "words")
    return Model(train_weights(hashed, rounds), save(count_words(hashed), "word-counts"))


def train_weights(hashed: DataFrame, rounds: int) -> dict[str, np.ndarray]:
    """Weights learned from all texts. Without any words they stay as they began."""
    weights = first_weights()
    for number in range(rounds):
        shared = hashed.sparkSession.sparkContext.broadcast(weights)

        def descend(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            own = {k: v.copy() for k, v in shared.value.items()}
            squares, seen, waiting, held = {k: np.full(s, 1e-6, np.float32) for k, s in SHAPES.items()}, 0, [], 0
            for batch in batches:
                for words in map(classes, hashes_in(batch)):
                    waiting.append(words)
                    held += len(words) - 2 * REACH
                    seen += len(words) - 2 * REACH
                    if held >= BLOCK_WORDS:
                        learn_block(own, squares, waiting, number, seen)
                        waiting, held = [], 0
            if held:
                learn_block(own, squares, waiting, number, seen)
            if seen:
                flat = np.concatenate([own[k].ravel() for k in SHAPES]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), float(seen)))],
                                                 names=["place", "weight", "seen"])

        rows = (hashed.mapInArrow(descend, "place long, weight double, seen double").groupBy("place")
                .agg((F.sum("weight") / F.sum("seen")).alias("weight")).toPandas().sort_values("place"))
        if len(rows):
            ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
            weights = {k: x.reshape(s).astype(np.float32) for (k, s), x in zip(SHAPES.items(), np.split(rows["weight"].to_numpy(), ends[:-1]), strict=True)}
    return weights


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_words, log_probability (the sum over all words) and its mean per word, for every row.

    Words that the model's corpus lacks count as if it had them once. Null, empty and blank texts have no words, the sum 0 and a null mean.
    Rows that repeat get equal scores. Other columns are ignored."""
    frequent = model.counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    totals = np.ones(CLASSES)  # one more than the class's words, for those that the corpus lacks
    for c, n in model.counts.groupBy(F.pmod("word", F.lit(CLASSES))).agg(F.sum("n")).collect():
        totals[c] += n
    known = np.append(frequent["word"].to_numpy(np.int64), np.iinfo(np.int64).max)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, known, np.log(np.append(frequent["n"].to_numpy(np.float64), 1)), np.log(totals)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known, logs, log_totals = shared.value
        for batch in batches:
            counts, sums, others = [], [], []
            for text in text_bytes(batch.column(2)):
                hashes = words_of(text)
                words = classes(hashes)
                places, at = np.arange(REACH, len(words) - REACH), np.searchsorted(known, hashes)
                found = known[at] == hashes
                total = float(logs[at[found]].sum() - log_totals[words[places]].sum())
                for start in range(0, len(places), 1024):
                    total += log_probability(weights, words, places[start:start + 1024])
                counts.append(len(places))
                sums.append(total)
                others.append(hashes[~found])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(sums, pa.float64()),
                                              pa.array(others, pa.list_(pa.int64()))], names=["row", "doc_id", "n_words", "sum", "others"])

    rows = save(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
                .mapInArrow(run, "row long, doc_id long, n_words long, sum double, others array<long>"), "scores")
    others = (rows.select("row", F.explode("others").alias("word")).join(model.counts.where("n > 1"), "word")  # the logarithm of 1 adds nothing
              .groupBy("row").agg(F.sum(F.round(F.log("n") * FINE).cast("long")).alias("more")))
    total = F.col("sum") + F.coalesce("more", F.lit(0)) / FINE
    return (rows.join(others, "row", "left").select("doc_id", "n_words", total.alias("log_probability"))
            .withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words"))))
