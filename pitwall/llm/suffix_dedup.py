"""Remove passages that occur more than once in a corpus.

A string is a fixed number of bytes, or of words, in a row (``Strings``). One that starts at two places is repeated, and all that it covers goes.
Words are compared by 64-bit hashes, whatever white space is between them. To find repeated strings without comparing all texts with all:

1. The anchor of a string is its part of ``gram`` units with the smallest hash. Equal strings have equal anchors. Neighbouring strings mostly
   share an anchor, and such a run of them is one row.
2. A run whose anchor occurs nowhere else has no repeated string. A run with an anchor that always stands in the same run of units
   consists of repeated strings only. That settles nearly all text by digests alone.
3. The distinct runs of the other anchors go to shards of bounded size by anchor. Each shard builds a suffix array by
   Larsson-Sadakane refinement and the common prefixes of neighbours by Kasai's method. Strings that share their whole length with a
   neighbour are repeated.
4. An anchor with more text than a shard may hold is spread over several, whose strings are then merged by fingerprint. Searching each shard's array for
   the strings of every other shard would take time with the square of their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.frames import fresh_name, save, text_bytes, with_row_locator
from pitwall.llm.shingles import mix, word_hashes

RUN = 512  # strings in a row at most
SHARD_BYTES = 1 << 20
ANCHOR_BYTES = 1 << 22  # an anchor with more text is spread over shards
_factors = np.random.default_rng(64).integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)


class Strings(NamedTuple):
    """Strings of ``length`` units in a row. Units are bytes or words."""
    length: int
    words: bool = False

    @property
    def gram(self) -> int:
        """Units in an anchor: a power of two, about a sixth of a string."""
        return 1 << min(max(self.length // 6, 1).bit_length() - 1, len(_factors))

    @property
    def parts(self) -> int:
        """Places in a string where an anchor may start."""
        return self.length - self.gram + 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(np.uint64 if self.words else np.uint8)

    def units(self, text: bytes) -> np.ndarray:
        return word_hashes(text) if self.words else np.frombuffer(text, np.uint8)


LONG_BYTES = Strings(400)


def anchors(units: np.ndarray, strings: Strings) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each part of ``gram`` units, and for each place where a string starts the smallest hash within."""
    values, width = units.astype(np.uint64) + np.uint64(1), 1
    for factor in _factors:
        if width == strings.gram:
            break
        values = values[:-width] * factor + values[width:]
        width *= 2
    hashes = values = mix(values)
    width, parts = 1, strings.parts
    while 2 * width <= parts:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = parts - width
    return hashes, np.minimum(values[:len(values) - rest], values[rest:])


def runs_of(units: np.ndarray, strings: Strings) -> tuple[np.ndarray, ...]:
    """Start, number of strings and anchor of each run of neighbouring strings with one anchor, and whether the anchor occurs in
    the run more than once, so that the run may hold equal strings itself."""
    if len(units) < strings.length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes, values = anchors(units, strings)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    counts = np.diff(np.append(starts, len(values)))
    if counts.max() > RUN:
        pieces = -(-counts // RUN)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + within * RUN
        counts = np.diff(np.append(starts, len(values)))
    again = [np.count_nonzero(hashes[s:s + n + strings.parts - 1] == v) > 1
             for s, n, v in zip(starts.tolist(), counts.tolist(), values[starts], strict=True)]
    return starts, counts, values[starts].view(np.int64), np.array(again)


def find_runs(rows: DataFrame, strings: Strings) -> DataFrame:
    """Runs of every text: file, row, start, strings, anchor, again (whether the anchor recurs within), and a digest of the run's units."""
    width = strings.dtype.itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for i, text in enumerate(text_bytes(batch.column("text"))):
                units = strings.units(text)
                starts, counts, values, again = runs_of(units, strings)
                view, ends = units.view(np.uint8).data, starts + counts + strings.length - 1
                digests = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip((starts * width).tolist(), (ends * width).tolist(), strict=True)]
                found.append((np.full(len(starts), i), starts, counts, values, again, np.array(digests, np.uint64).view(np.int64)))
            if found:
                index, *columns = (np.concatenate(x) for x in zip(*found, strict=True))
                owner = [batch.column(c).take(pa.array(index)) for c in ("file", "row")]
                yield pa.RecordBatch.from_arrays([*owner, *[pa.array(c) for c in columns]], names=["file", "row", "start", "strings", "anchor", "again", "digest"])

    return rows.select("file", "row", "text").mapInArrow(run, "file long, row long, start long, strings long, anchor long, again boolean, digest long")


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of what follows from there on. Starts with the order by as many symbols as 64 bits hold; then only groups
    that are still equal are sorted, by the rank of what comes after the sorted length, which doubles each time."""
    bits = int(text.max()).bit_length()
    sorted_length = 64 // bits
    n, padded = len(text), np.concatenate([text, np.zeros(sorted_length, text.dtype)]).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(sorted_length):
        keys = (keys << np.uint64(bits)) | padded[i:n + i]
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0)) + 1
    while len(open_ := np.flatnonzero(~(first & np.append(first[1:], True)))):
        places = order[open_]
        keys = rank[places] * (n + 1) + rank[np.minimum(places + sorted_length, n)]
        inner = np.argsort(keys, kind="stable")
        order[open_], ordered = places[inner], keys[inner]
        first[open_] = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0)) + 1
        sorted_length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, cap: int) -> np.ndarray:
    """For the ``counts`` places from each of ``starts`` on: how many symbols, up to ``cap``, the suffix shares with the one before it in ``order``.
    Kasai's method: the next place shares at most one symbol less, so only the rest is compared. All runs advance side by side."""
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(cap + 1, text.dtype)])
    result, shared = np.zeros(len(text), np.int64), np.zeros(len(starts), np.int64)
    for step in range(int(counts.max())):
        runs = np.flatnonzero(counts > step)
        here = starts[runs] + step
        there, length = before[here], np.maximum(shared[runs] - 1, 0)
        going = np.flatnonzero(there >= 0)
        length[there < 0] = 0
        while len(going):
            going = going[length[going] < cap]
            going = going[padded[here[going] + length[going]] == padded[there[going] + length[going]]]
            length[going] += 1
        result[here], shared[runs] = length, length
    return result


def repeated_strings(forms: list[bytes], strings: Strings) -> list[np.ndarray]:
    """For each run of units: which of its strings also start elsewhere in ``forms``."""
    sizes = np.array([len(f) for f in forms]) // strings.dtype.itemsize
    starts, counts = np.cumsum(sizes + 1) - sizes - 1, sizes - strings.length + 1
    symbols, end = np.frombuffer(b"".join(forms), strings.dtype), 0xFF  # a byte that UTF-8 never has
    if strings.words:
        found, symbols = np.unique(symbols, return_inverse=True)
        end = len(found)
    text = np.insert(symbols, np.cumsum(sizes), end)  # no string reaches over an end
    order = suffix_array(text)
    equal = common_prefixes(text, order, starts, counts, strings.length) >= strings.length
    ordered = equal[order]
    repeated = np.zeros(len(text), bool)
    repeated[order] = ordered | np.append(ordered[1:], False)
    return [repeated[s:s + n] for s, n in zip(starts.tolist(), counts.tolist(), strict=True)]


def spans_of(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, after the last) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


SPAN = "anchor long, digest long, first long, last long, print binary"


def search_shard(shard: pa.Table, strings: Strings) -> pa.Table:
    """Repeated strings of each run as spans, or the fingerprints of all its strings where the anchor has text in other shards too."""
    rows, width = [], strings.dtype.itemsize
    for anchor, digest, spread, form, flags in zip(*[shard[c].to_pylist() for c in ("anchor", "digest", "spread", "form")],
                                                   repeated_strings(shard["form"].to_pylist(), strings), strict=True):
        if spread == 1:
            rows += [(anchor, digest, a, b, None) for a, b in spans_of(flags)]
        else:
            rows += [(anchor, digest, i, i + 1, hashlib.blake2b(form[i * width:(i + strings.length) * width], digest_size=16).digest()) for i in range(len(flags))]
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.table({n.split()[0]: pa.array(c, k) for n, c, k in zip(SPAN.split(", "), columns, kinds, strict=True)})


def merge_shards(found: DataFrame) -> DataFrame:
    """Spans of repeated strings, with those of anchors that were spread over several shards."""
    alone = found.where("print is not null")
    twice = alone.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print")
    return found.where("print is null").unionByName(alone.join(twice, "print", "left_semi")).select("anchor", "digest", "first", "last")


def search_forms(runs: DataFrame, rows: DataFrame, strings: Strings, shard_bytes: int, anchor_bytes: int) -> DataFrame:
    """Spans (anchor, digest, first, last) of repeated strings within the distinct runs of ``runs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = map(strings.units, text_bytes(batch.column("text"))), batch.column("wanted").to_pylist()
            cuts = [(w["anchor"], w["digest"], w["spread"], t[w["start"]:w["start"] + w["strings"] + strings.length - 1].tobytes())
                    for t, ws in zip(texts, wanted, strict=True) for w in ws]
            anchor, digest, spread, form = zip(*cuts, strict=True) if cuts else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(digest, pa.int64()), pa.array(spread, pa.int64()),
                                              pa.array(form, pa.binary())], names=["anchor", "digest", "spread", "form"])

    def search(shard: pa.Table) -> pa.Table:
        return search_shard(shard, strings)

    forms = save(runs.groupBy("anchor", "digest").agg(F.min(F.struct("file", "row", "start", "strings")).alias("home"))
                 .select("anchor", "digest", "home.*"), "forms")
    size = F.sum((F.col("strings") + strings.length - 1) * strings.dtype.itemsize)
    total = forms.agg(size).first()[0]
    if not total:
        return rows.sparkSession.createDataFrame([], "anchor long, digest long, first long, last long")
    spread = forms.groupBy("anchor").agg(F.ceil(size / anchor_bytes).alias("spread"))
    wanted = (forms.join(spread, "anchor").groupBy("file", "row")
              .agg(F.collect_list(F.struct("anchor", "digest", "spread", "start", "strings")).alias("wanted")))
    texts = (rows.join(wanted, ["file", "row"]).select("text", "wanted")
             .mapInArrow(cut, "anchor long, digest long, spread long, form binary"))
    shards = -(-total // shard_bytes)
    found = (texts.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).withColumn("part", F.pmod(F.xxhash64("digest"), "spread"))
             .groupBy("shard", "part").applyInArrow(search, SPAN))
    return merge_shards(save(found, "spans"))


def find_repeats(docs: DataFrame, file: str, row: str, strings: Strings, shard_bytes: int = SHARD_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """``docs``, with row locators in the columns ``file`` and ``row`` -> file, row and ``spans``, the ranges (first, last, words)
    that repeated strings cover, for each text that has any. They count words where ``words`` is true, else bytes, and may overlap."""
    rows = docs.select(F.xxhash64(file).alias("file"), F.col(row).alias("row"), "text")
    runs = save(find_runs(rows, strings), "runs")
    known = (runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("inner"), (F.min("digest") != F.max("digest")).alias("varied"))
             .where("n > 1 or inner").selectExpr("anchor", "varied or n = 1 as varied"))
    shared = save(runs.join(known, "anchor"), "shared-runs")
    varied = shared.where("varied")
    partly = varied.join(search_forms(varied, rows, strings, shard_bytes, anchor_bytes), ["anchor", "digest"])
    copied = varied.join(varied.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), ["anchor", "digest"], "left_semi")
    whole = shared.where("not varied").unionByName(copied)
    spans = (partly.selectExpr("file", "row", "start + first as first", f"start + last + {strings.length - 1} as last")
             .unionByName(whole.selectExpr("file", "row", "start as first", f"start + strings + {strings.length - 1} as last")))
    return spans.groupBy("file", "row").agg(F.collect_list(F.struct("first", "last", F.lit(strings.words).alias("words"))).alias("spans"))


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and where it has ended."""
    values = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (values != 32) & ((values < 9) | (values > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def removed_ranges(text: bytes, spans: list[dict] | None) -> list[tuple[int, int]]:
    """The byte ranges of all spans in order, with those that overlap or touch made one. White space around a span of words stays."""
    spans = [] if spans is None else spans
    ranges = [(s["first"], s["last"]) for s in spans if not s["words"]]
    if len(ranges) < len(spans):
        starts, ends = word_edges(text)
        ranges += [(int(starts[s["first"]]), int(ends[s["last"] - 1])) for s in spans if s["words"]]
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def keep_outside(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    edges = [0, *[x for r in ranges for x in r], len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def with_spans(docs: DataFrame, file: str, row: str, spans: str, kinds: tuple[Strings, ...]) -> DataFrame:
    found = reduce(DataFrame.unionByName, [find_repeats(docs, file, row, k) for k in kinds])
    if len(kinds) > 1:
        found = found.groupBy("file", "row").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    found = found.select(F.col("file").alias(f"{spans}_file"), F.col("row").alias(f"{spans}_row"), F.col("spans").alias(spans))
    return docs.join(found, (F.xxhash64(file) == F.col(f"{spans}_file")) & (F.col(row) == F.col(f"{spans}_row")), "left")


def repeat_report(docs: DataFrame, strings: Strings = LONG_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row, for the bytes left without repeated strings.

    Null texts count as empty. Texts shorter than a string have none. Every copy goes, the first one
    too, and so do both rows of a repeated row. Other columns are ignored."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, digests = [], [], [], []
            for text, spans in zip(text_bytes(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                ranges = removed_ranges(text, spans)
                sizes.append(len(text))
                removed.append(sum(b - a for a, b in ranges))
                counts.append(len(ranges))
                digests.append(hashlib.sha256(keep_outside(text, ranges)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (sizes, removed, counts)], pa.array(digests)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = with_row_locator(docs.select(F.col("doc_id").cast("long"), "text"), "file", "row")
    return (with_spans(rows, "file", "row", "spans", (strings,)).select("doc_id", "text", "spans")
            .mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def drop_repeats(docs: DataFrame, *kinds: Strings) -> DataFrame:
    """``docs`` with repeated strings of all ``kinds`` (400 bytes, if none is given) cut out of ``text``; ``n_chars``, where there is such a column, follows. A character of which only some bytes are repeated
    stays. All rows stay, even with nothing left of the text, and null texts stay null."""
    file, row, spans = (fresh_name(docs.columns, n) for n in ("_file", "_row", "_spans"))

    @F.pandas_udf(T.StringType())
    def cut(texts, found):
        return texts.combine(found, lambda t, s: None if t is None else cut_characters(t, removed_ranges(t.encode(), s)))

    changed = (with_spans(with_row_locator(docs, file, row), file, row, spans, kinds or (LONG_BYTES,))
               .withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(cut("text", spans))))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def cut_characters(text: str, ranges: list[tuple[int, int]]) -> str:
    data = text.encode()
    inner = []
    for first, last in ranges:
        while first < last and data[first] & 0xC0 == 0x80:
            first += 1
        while first < last < len(data) and data[last] & 0xC0 == 0x80:
            last -= 1
        inner.append((first, last))
    return keep_outside(data, inner).decode()
