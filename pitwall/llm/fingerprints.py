"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: each symbol gets a label from the lowest bit in which it differs from
its neighbour, repeated until labels are below six, and phrases begin at local maxima. Cuts depend on a few neighbouring symbols
only, so a passage is cut alike wherever it stands, but for its ends. Phrases get names by their content and are symbols of the next level.

The fingerprint keeps, for each level, the smallest names in ``SLOTS`` classes. The share of equal slots estimates how many phrases two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shingles import mix

LEVELS, SLOTS = 4, 1 << 5
ENOUGH = 12  # filled slots that make a level fit for comparison
TOSSES = 4
RUN = np.uint64(1 << 8)  # added for each repetition, so that neighbours still differ
RANGE_ROWS = 2000
EMPTY = 0xFFFF
NONE = np.iinfo(np.uint64).max
BLOCK_CHARS = 1 << 19
_places = np.random.default_rng(11).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def toss(labels: np.ndarray) -> np.ndarray:
    """From the second symbol on: the place of the lowest bit in which it differs from the one before, and its value there."""
    one = labels.dtype.type(1)
    differ = labels[1:] ^ labels[:-1]
    place = np.bitwise_count((differ & (~differ + one)) - one)
    return 2 * place + ((labels[1:] >> place) & one).astype(np.uint8)


def phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that the symbols fall into: bytes at first, then 64-bit names. ``starts``: where each text begins, and where its phrases
    begin in the result. Texts stand one after another, but none has any influence on the next."""
    change = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    change[starts] = True
    if not change.all():  # a run of equal symbols is one symbol
        first = np.flatnonzero(change)
        lengths = np.diff(first, append=len(symbols)).astype(np.uint64)
        symbols, starts = symbols[first].astype(np.uint64) + (lengths - np.uint64(1)) * RUN, np.searchsorted(first, starts)
    labels = symbols
    for _ in range(TOSSES):
        labels = toss(labels)
    peak = np.zeros(len(symbols), bool)
    peak[TOSSES + 1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    for i in range(TOSSES + 1):  # these depend on the text before
        peak[np.minimum(starts + i, len(symbols) - 1)] = False
    peak[starts - 1] = False  # and these on the text behind
    peak[starts] = True
    begins = np.flatnonzero(peak)
    within = np.arange(len(symbols)) - np.repeat(begins, np.diff(begins, append=len(symbols)))
    return mix(np.add.reduceat(symbols * _places[within & 63], begins)), np.searchsorted(begins, starts)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """For each text ``SLOTS`` 16-bit numbers a level, all ``EMPTY`` for a text without characters."""
    result = np.full((len(texts), LEVELS, SLOTS), EMPTY, np.uint16)
    sizes = np.array([len(t) for t in texts], np.int64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return result
    symbols, starts = np.frombuffer(b"".join(texts), np.uint8), (np.cumsum(sizes) - sizes)[filled]
    for level in range(LEVELS):
        symbols, starts = phrases(np.append(symbols, np.zeros(TOSSES + 3, symbols.dtype)), np.append(starts, len(symbols)))
        symbols, starts = symbols[:starts[-1]], starts[:-1]
        owner = np.repeat(np.arange(len(filled)), np.diff(starts, append=len(symbols)))
        least = np.full(len(filled) * SLOTS, NONE, np.uint64)
        np.minimum.at(least, owner * SLOTS + (symbols & np.uint64(SLOTS - 1)).view(np.int64), symbols >> np.uint64(5))
        result[filled, level] = np.where(least == NONE, EMPTY, mix(least) % np.uint64(EMPTY)).reshape(-1, SLOTS)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots, at the level of the longest phrases of which both texts have enough. 1 for equal fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    fit = np.flatnonzero(np.minimum((a != EMPTY).sum(axis=1), (b != EMPTY).sum(axis=1)) >= ENOUGH)
    x, y = (m[fit[-1] if len(fit) else 0] for m in (a, b))
    used = (x != EMPTY) | (y != EMPTY)
    return float((x == y)[used].mean()) if used.any() else 0.0


def as_text(value: np.ndarray) -> str:
    return value.astype(">u2").tobytes().hex()


def beside_next(docs: DataFrame) -> DataFrame:
    """doc_id and text of each document in ranges of doc_id: sorted by ``range``, ``ahead`` and doc_id within partitions. A row with ``ahead`` is the
    first of the next range (after the last: of the first), so each range knows what follows it. Texts are sent once."""
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
    count = ids.count()
    parts = max(1, count // RANGE_ROWS)
    bounds = np.unique(ids.agg(F.percentile_approx("id", [i / parts for i in range(1, parts + 1)], 10_000)).first()[0] or [0])[:-1]

    def range_of(values: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, values, side="left")

    @F.pandas_udf("long")
    def own_range(values: pd.Series) -> pd.Series:
        return pd.Series(range_of(values.to_numpy()))

    heads = sorted((r["id"], r["range"]) for r in ids.groupBy(own_range("id").alias("range")).agg(F.min("id").alias("id")).collect())
    before = {head: heads[i - 1][1] for i, (head, _) in enumerate(heads)}

    @F.pandas_udf("array<long>")
    def ranges(values: pd.Series) -> pd.Series:
        own = range_of(values.to_numpy())
        return pd.Series([[2 * r, 2 * before[v] + 1] if v in before else [2 * r] for v, r in zip(values.tolist(), own.tolist(), strict=True)])

    placed = docs.select("doc_id", "text", F.explode(ranges(F.coalesce("doc_id", F.lit(-(1 << 63))))).alias("place"))
    return (placed.selectExpr("doc_id", "text", "shiftright(place, 1) as range", "place % 2 = 1 as ahead")
            .repartition("range").sortWithinPartitions("range", "ahead", "doc_id", "text"))


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """doc_id, text and the next text, for sorted rows of ``beside_next``."""
    last = None
    for batch in batches:
        for doc_id, text, part, ahead in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if last and last[2] == part:
                if last[3]:
                    continue  # rows that share the id of the one that follows the range
                yield last[0], last[1], text or ""
            last = doc_id, text or "", part, ahead


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text, and of the text with its last half replaced by the start of the next document's, with the likeness of the
    text to that edit and to the next document.

    Documents follow each other by doc_id (null first, ties by text), and the first comes after the last. Null texts count as empty. Equal texts have equal
    fingerprints. Other columns are ignored."""
    columns = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
               "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}

    def report(block: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
        edits = [text[:len(text) - len(text) // 2] + following[:len(text) // 2] for _, text, following in block]
        encoded = {t: t.encode() for _, *pair in block for t in pair} | {t: t.encode() for t in edits}
        marks = dict(zip(encoded, fingerprints(list(encoded.values())), strict=True))
        rows = [(doc_id, len(text), hashlib.sha256(encoded[edit]).hexdigest(), as_text(marks[text]), as_text(marks[edit]),
                 likeness(marks[text], marks[edit]), likeness(marks[text], marks[following]))
                for (doc_id, text, following), edit in zip(block, edits, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), columns.values(), strict=True)], names=list(columns))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for doc_id, text, following in neighbours(batches):
            block.append((doc_id, text, following))
            held += len(text)
            if held >= BLOCK_CHARS:
                yield report(block)
                block, held = [], 0
        if block:
            yield report(block)

    return beside_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(
        compare, """doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double""")
