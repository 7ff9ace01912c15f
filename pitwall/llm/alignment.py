"""Alignment of two tokenizers' tokens over the same texts.

Tokens of A and B overlap where their byte ranges do, and places where both end cut a text into
groups. The ends of both are merged by merge-path partitioning: binary searches along the diagonals of
the merge split it into pieces of equal work, each piece emits the overlaps at its own ends, and an
end that lies on the border of two pieces is stitched together afterwards.

Neither tokenizer joins a word with the space behind it, so a text's tokens are those of its words,
and each worker aligns a word once. The counts of linked tokens over the whole corpus come back to
the documents block by block: a block is a few megabytes of documents with their distinct links, so
no machine ever holds the links of the whole corpus.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, compress
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.llm.frames import save
from pitwall.llm.words import load_tokenizer

BLOCK_BYTES = 8 << 20
CACHED_WORDS = 300_000
PIECE = 1 << 14
SPACED = re.compile(r"^ |\s ")
AFTER_WORD = re.compile(r"(?<=\S) ")


class Word(NamedTuple):
    """An aligned word: its links (A id << 32 | B id, as bytes of 64-bit integers), counts, and groups as text."""

    links: bytes
    n_a: int
    n_b: int
    n_groups: int
    groups: str


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of two ascending arrays, with the place of the first value in ``a`` and in ``b`` that isn't less.
    For ends of tokens these are the pairs of tokens that overlap."""
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        further = np.zeros(len(steps), bool)
        further[open_] = a[middle[open_]] <= b[steps[open_] - middle[open_] - 1]
        low, high = np.where(open_ & further, middle + 1, low), np.where(open_ & ~further, middle, high)
    ends, in_a, in_b = [], [], []
    for i0, i1, j0, j1 in zip(low, low[1:], steps - low, (steps - low)[1:], strict=False):
        own = np.union1d(a[i0:i1], b[j0:j1])
        if ends and len(ends[-1]) and len(own) and ends[-1][-1] == own[0]:  # an end of both, cut apart by the border
            own = own[1:]
        ends.append(own)
        in_a.append(i0 + np.searchsorted(a[i0:i1], own))
        in_b.append(j0 + np.searchsorted(b[j0:j1], own))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ends, in_a, in_b))


def byte_alphabet() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: visible Latin-1 characters for themselves, and
    the letters from U+0100 on for the others, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()


def spells(ids: list[list[int]], tokens: list[bytes], texts: list[bytes]) -> list[bool]:
    """Whether the tokens of each text join to it. Mostly all do, which one comparison of all bytes and one of the borders show."""
    joined = [tokens[i] for x in ids for i in x]
    borders = np.append(0, np.cumsum(list(map(len, joined)), dtype=np.int64))[np.cumsum(list(map(len, ids)), dtype=np.int64)]
    if b"".join(joined) == b"".join(texts) and np.array_equal(borders, np.cumsum(list(map(len, texts)), dtype=np.int64)):
        return [True] * len(texts)
    return [b"".join(map(tokens.__getitem__, x)) == t for x, t in zip(ids, texts, strict=True)]


def once(values: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Each distinct value once, in any order. ``marks`` is scratch space with a place for every value."""
    places = np.arange(len(values))
    marks[values] = places
    return values[marks[values] == places]


class Aligner:
    """Aligns texts, each with a space before it, under a byte-level tokenizer file (A) and a SentencePiece model (B)."""

    def __init__(self, tokenizer: str, model: str):
        import sentencepiece

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = load_tokenizer(tokenizer), sentencepiece.SentencePieceProcessor(model_file=model)
        self.a.encode_special_tokens = True
        letters = byte_alphabet()
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        vocabulary = {i: t for t, i in self.a.get_vocab().items()}
        self.a_bytes = [b"" if (t := vocabulary.get(i, "")) in special else bytes(letters[c] for c in t) for i in range(max(vocabulary) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece_bytes(p) for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        # How ids are written within a group and at the end of its A and of its B tokens.
        self.signs = np.array([f"{i}{end}" for size, last in ((len(self.a_bytes), "|"), (len(pieces), ";")) for i in range(size) for end in (",", last)], object)
        self.sign_sizes = np.array(list(map(len, self.signs)), np.int64)
        self.space = self.b.piece_to_id("▁")
        with open(tokenizer, encoding="utf-8") as f:
            spec = json.load(f)
        before = spec["pre_tokenizer"]
        self.by_word = (before["type"] == "ByteLevel" and before["use_regex"] and spec["normalizer"] is None
                        and not any(re.search("[^▁]▁", p) for p in pieces))
        self.words: dict[str, Word | None] = {}
        self.older: dict[str, Word | None] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text, without the space before each. White space beyond that stays with the word behind it."""
        if not self.by_word:
            return [text]
        return AFTER_WORD.split(text) if SPACED.search(text) else text.split(" ")

    def align(self, texts: list[str]) -> list[Word | None]:
        """Each text's alignment, or None where the tokens don't spell the text."""
        a_ids = [e.ids for e in self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)]
        b_ids = [ids if t else [self.space] for t, ids in zip(texts, self.b.encode(texts, num_threads=1), strict=True)]
        spaced = [b" " + t.encode() for t in texts]
        spelled = [x and y for x, y in zip(spells(a_ids, self.a_bytes, spaced), spells(b_ids, self.b_bytes, spaced), strict=True)]
        a, b = (np.fromiter(chain.from_iterable(compress(ids, spelled)), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends, in_a, in_b = merge_path(a_ends, b_ends)
        links = a[in_a] << 32 | b[in_b]
        closed = np.flatnonzero((a_ends[in_a] == ends) & (b_ends[in_b] == ends))  # links that end a group
        # Each group is written as its A tokens, then its B tokens: all ids go into one text, from which every word takes its part.
        a_to, b_to = in_a[closed] + 1, in_b[closed] + 1
        a_size, b_size = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        signs = np.empty(a_size.sum() + b_size.sum(), np.int64)
        signs[np.arange(a_size.sum()) + np.repeat(b_to - b_size, a_size)] = 2 * a[:a_size.sum()]
        signs[np.arange(b_size.sum()) + np.repeat(a_to, b_size)] = 2 * (b[:b_size.sum()] + len(self.a_bytes))
        signs[a_to + b_to - b_size - 1] += 1
        signs[a_to + b_to - 1] += 1
        groups = "".join(self.signs[signs].tolist())
        written = np.append(0, np.cumsum(self.sign_sizes[signs])[a_to + b_to - 1])
        sizes = np.cumsum(list(map(len, compress(spaced, spelled))), dtype=np.int64)
        link_to, group_to = np.searchsorted(ends, sizes, "right"), np.searchsorted(ends[closed], sizes, "right")
        parts = zip((8 * link_to).tolist(), group_to.tolist(), written[group_to].tolist(), strict=True)
        linked, out = links.tobytes(), []
        link_at, group_at, at = 0, 0, 0
        for x, y, ok in zip(a_ids, b_ids, spelled, strict=True):
            if not ok:
                out.append(None)
                continue
            link_end, group_end, end = next(parts)
            out.append(Word(linked[link_at:link_end], len(x), len(y), group_end - group_at, groups[at:end - 1]))
            link_at, group_at, at = link_end, group_end, end
        return out

    def look_up(self, words: list[str]) -> None:
        """Align those of ``words`` that aren't known yet. At half of ``CACHED_WORDS`` the cache starts afresh, and words that
        come up again are taken over from the half before."""
        if len(self.words) > CACHED_WORDS // 2:
            self.words, self.older = {}, self.words
        missing = set(words).difference(self.words)
        again = missing.intersection(self.older)
        self.words.update(zip(again, map(self.older.__getitem__, again), strict=True))
        new = list(missing - again)
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            self.words.update(zip(part, self.align(part), strict=True))


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for objects that refer to each other: words and ids never do, and it walks through all that are cached."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


_aligners: dict[tuple[str, str], Aligner] = {}  # of this worker; they outlive a task

COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups string"
# A document's row has words, numbers into the lists of its block's own row: the links of each word (as numbers into pairs), and
# each pair of linked ids with the number of documents in the block that hold it.
STORED = f"block long, {COUNTS}, words binary, links binary, link_counts binary, pairs array<long>, documents array<int>"


@no_cycle_search()
def align_block(aligner: Aligner, texts: list[str | None], describe: Callable[[str], str]) -> tuple[list[dict], dict]:
    """One row per text, and the row of their block."""
    split = [aligner.split(t) if t else [] for t in texts]
    distinct_words = dict.fromkeys(chain.from_iterable(split))
    aligner.look_up(list(distinct_words))
    known = aligner.words
    if unspelled := {w for w in distinct_words if known[w] is None}:
        split = [words if unspelled.isdisjoint(words) else [] for words in split]
        distinct_words = dict.fromkeys(chain.from_iterable(split))
    number = {w: i for i, w in enumerate(distinct_words)}
    numbers = [np.fromiter(map(number.__getitem__, words), np.int32, len(words)) for words in split]
    found = [known[w] for w in number]
    groups = [w.groups for w in found]
    links = np.frombuffer(b"".join([w.links for w in found]), np.int64)
    link_counts = np.array([len(w.links) // 8 for w in found], np.int64)
    starts = np.cumsum(link_counts) - link_counts
    sizes = np.fromiter(chain.from_iterable(map(attrgetter("n_a", "n_b", "n_groups"), found)), np.int64).reshape(-1, 3)
    pairs, place = np.unique(links, return_inverse=True)
    documents = np.zeros(len(pairs), np.int32)
    word_marks, pair_marks = np.zeros(len(number), np.int64), np.zeros(len(pairs), np.int64)
    rows = []
    for words, own in zip(split, numbers, strict=True):
        distinct = once(own, word_marks)
        counts = link_counts[distinct]
        each = np.repeat(starts[distinct] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        documents[once(place[each], pair_marks)] += 1
        n_a, n_b, n_groups = sizes[own].sum(axis=0).tolist()
        rows.append({"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": int(link_counts[own].sum()),
                     "groups": describe(";".join([groups[i] for i in own.tolist()])) if words else "", "words": own.tobytes()})
    return rows, {"links": place.astype(np.int32).tobytes(), "link_counts": link_counts.astype(np.int32).tobytes(),
                  "pairs": pairs, "documents": documents}


def add_counts(docs: pa.Table, counts: pa.Table, names: list[str]) -> pa.Table:
    """The documents of a block with n_best and count_sum, from the corpus-wide count of each of its pairs."""
    is_block = docs.column("pairs").is_valid()
    block, docs = docs.filter(is_block), docs.filter(pa.compute.invert(is_block))
    count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    at = counts.column("at").to_numpy()
    count[at], best[at] = counts.column("n").to_numpy(), counts.column("is_best").to_numpy()
    links = np.frombuffer(block.column("links")[0].as_py(), np.int32)
    ends = np.cumsum(np.frombuffer(block.column("link_counts")[0].as_py(), np.int32), dtype=np.int64)

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values[links]))[ends], prepend=0) if len(ends) else ends

    best_of, sum_of = per_word(best), per_word(count)
    words = [np.frombuffer(w.as_py(), np.int32) for w in docs.column("words")]
    return (docs.select(names).append_column("n_best", pa.array([int(best_of[w].sum()) for w in words], pa.int64()))
            .append_column("count_sum", pa.array([int(sum_of[w].sum()) for w in words], pa.int64())))


def align_tokens(docs: DataFrame, tokenizer: str, model: str, describe: Callable[[str], str] = str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer file (A) and a SentencePiece model (B) over " " + text, for each row of ``docs``.

    Columns: doc_id; n_a, n_b: tokens; n_groups: runs between places where both end; n_links: pairs of overlapping tokens; groups:
    the ids of each group, as in "a1,a2|b1;a3|b2", or what ``describe`` makes of that text; n_best: links between an A id and the
    B id that it is linked with in most documents (ties count); count_sum: the sum over all links of the number of documents that
    hold a link of the same two ids. ``docs`` needs doc_id and text; other columns don't matter. Texts that are null or empty, and
    those that the tokens don't spell exactly, have zeros and no groups. Rows that repeat are documents of their own."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligners.get((tokenizer, model)) or _aligners.setdefault((tokenizer, model), Aligner(tokenizer, model))
        task, ids, texts, size, blocks = TaskContext.get().partitionId() << 32, [], [], 0, 0

        def rows() -> pa.RecordBatch:
            found, block = align_block(aligner, texts, describe)
            named = [{"doc_id": i, "block": task + blocks, **row} for i, row in zip(ids, found, strict=True)]
            return pa.RecordBatch.from_pylist([*named, {"block": task + blocks, **block}], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "") + 100
                if size >= BLOCK_BYTES:
                    yield rows()
                    ids, texts, size, blocks = [], [], 0, blocks + 1
        if ids:
            yield rows()

    stored = f"doc_id {id_type}, {STORED}"
    schema = to_arrow_schema(StructType.fromDDL(stored))
    aligned = save(docs.select("doc_id", "text").mapInArrow(align, stored), "alignment")
    pairs = aligned.where(F.col("pairs").isNotNull()).select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "_p"))
    pairs = pairs.select("block", "at", F.col("_p.pairs").alias("pair"), F.col("_p.documents").alias("documents"))
    counts = save(pairs.groupBy("pair").agg(F.sum("documents").alias("n")), "links")
    a_id = F.shiftright("pair", 32).alias("a")
    best = counts.groupBy(a_id).agg(F.max("n").alias("most"))
    judged = counts.select("*", a_id).join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("is_best"))
    back = pairs.select(F.col("block").alias("of_block"), "at", "pair").join(judged, "pair").select("of_block", "at", "n", "is_best")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    return (aligned.groupBy("block").cogroup(back.groupBy("of_block"))
            .applyInArrow(lambda own, found: add_counts(own, found, names), f"doc_id {id_type}, {COUNTS}, n_best long, count_sum long"))
