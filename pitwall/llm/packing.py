"""Pack tokenised documents into training sequences of several context sizes.

Every document goes to the tier of its length: parts that fill a whole longest window stand alone,
and the rest belongs to the smallest context that holds it. Tiers are packed from the longest to the
shortest. A sequence starts with the longest piece left in its tier, its gap is filled with the
longest pieces of shorter tiers that fit, and the last gap with the head of a piece cut to measure. So every
sequence is full, apart from the last one of a task.

Packing needs no shuffle: each task packs the documents of its own partition, block by block, and
holds one block in memory. Ids of sequences and step groups begin with the partition's number, so a
task that runs again after a lost executor gives the same rows again.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.frames import text_bytes
from pitwall.llm.words import id_encoder

CONTEXTS = (512, 1024, 2048, 4096)
BLOCK_TOKENS = 1 << 20
STEP_TOKENS = 1 << 16
STEP_WINDOW = 8

SCHEMA = """doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, context bigint, step_group bigint"""


@dataclass(order=True)
class Piece:
    """``ids`` of a document from ``start`` on, as bytes of 32-bit integers."""
    length: int
    order: int
    start: int
    doc_id: int | None = field(compare=False)
    doc_tokens: int = field(compare=False)
    ids: memoryview = field(compare=False)

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head = Piece(at, self.order, self.start, self.doc_id, self.doc_tokens, self.ids[:4 * at])
        return head, Piece(self.length - at, self.order, self.start + at, self.doc_id, self.doc_tokens, self.ids[4 * at:])


class Tiers:
    """Pieces by the smallest context that holds them, each tier sorted by length."""

    def __init__(self, contexts: tuple[int, ...]):
        self.pools: dict[int, list[Piece]] = {c: [] for c in sorted(contexts)}

    def add(self, piece: Piece) -> None:
        insort(self.pools[next(c for c in self.pools if c >= piece.length)], piece)

    def fill(self, gap: int, context: int) -> Piece | None:
        """The longest piece of the tiers up to ``context`` that fits in the gap, else the head of
        the shortest piece there."""
        pools = [p for c, p in self.pools.items() if c <= context and p]
        for pool in reversed(pools):
            if at := bisect_right(pool, gap, key=lambda p: p.length):
                return pool.pop(at - 1)
        if not pools:
            return None
        head, tail = pools[0].pop(0).cut(gap)
        self.add(tail)
        return head

    def sequences(self) -> Iterator[tuple[int, list[Piece]]]:
        """(context, pieces), longest context first. Only the last can have a gap."""
        for context, pool in reversed(self.pools.items()):
            while pool:
                pieces = [pool.pop()]
                gap = context - pieces[0].length
                while gap and (piece := self.fill(gap, context)):
                    pieces.append(piece)
                    gap -= piece.length
                yield context, pieces


class StepGroups:
    """Number the sequences of one context so that each step group has the same number of tokens and
    the groups of a window have about equal attention cost (the sum of squared piece lengths)."""

    def __init__(self, context: int, first: Iterator[int]):
        self.context, self.first, self.waiting = context, first, []
        self.size = max(1, STEP_TOKENS // context)

    def add(self, sequence: tuple[int, list[Piece]]) -> Iterator[tuple[int, int, list[Piece]]]:
        self.waiting.append(sequence)
        if len(self.waiting) == self.size * STEP_WINDOW:
            yield from self.deal()

    def deal(self) -> Iterator[tuple[int, int, list[Piece]]]:
        """(step group, sequence id, pieces): the costliest sequences go round the groups there and back."""
        groups = [next(self.first) for _ in range(-(-len(self.waiting) // self.size))]
        turn = groups + groups[::-1]
        ranked = sorted(self.waiting, key=lambda s: (-sum(p.length ** 2 for p in s[1]), s[0]))
        for i, (number, pieces) in enumerate(ranked):
            yield turn[i % len(turn)], number, pieces
        self.waiting = []


def pack_partition(documents: Iterator[tuple[int | None, bytes]], contexts: tuple[int, ...],
                   partition: int) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for documents given as (id, ids in bytes)."""
    longest, base = max(contexts), partition << 40
    numbers, steps = iter(range(base, base + (1 << 40))), iter(range(base, base + (1 << 40)))
    groups = {c: StepGroups(c, steps) for c in contexts}

    def rows(dealt: Iterator[tuple[int, int, list[Piece]]], context: int) -> Iterator[tuple]:
        for step, number, pieces in dealt:
            offset = 0
            for p in pieces:
                yield p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, number, offset, context, step
                offset += p.length

    def pack(tiers: Tiers, last: bool) -> Iterator[tuple]:
        left: list[Piece] = []
        for context, pieces in tiers.sequences():
            if not last and sum(p.length for p in pieces) < context:
                left += pieces
            else:
                yield from rows(groups[context].add((next(numbers), pieces)), context)
        for piece in left:
            tiers.add(piece)

    tiers, held = Tiers(contexts), 0
    for order, (doc_id, ids) in enumerate(documents):
        view, n = memoryview(ids), len(ids) // 4
        for start in range(0, n, longest):
            part = view[4 * start:4 * (start + longest)]
            tiers.add(Piece(len(part) // 4, order, start, doc_id, n, part))
        held += n
        if held >= BLOCK_TOKENS:
            yield from pack(tiers, last=False)
            held = 0
    yield from pack(tiers, last=True)
    for context, group in groups.items():
        yield from rows(group.deal(), context)


_encoders: dict = {}  # of this worker; they outlive a task


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2,
                   contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """One row per piece of a document: where it lies in the document (``start``, ``length``, of
    ``doc_tokens`` ids), its checksum, and where it was put (``sequence_id``, ``offset`` in it), with the
    sequence's ``context`` size and ``step_group``.

    A document's ids are the tokenizer's, without special tokens, and then ``end_id``. A null or empty
    text has ``end_id`` alone. Rows that repeat, or share a doc_id, are packed once each. Other columns are ignored."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = id_encoder(tokenizer)
        encode, end = _encoders[tokenizer], np.array([end_id], "<u4").tobytes()
        documents = ((doc_id.as_py(), encode(text) + end) for batch in batches
                     for doc_id, text in zip(batch.column(0), text_bytes(batch.column(1)), strict=True))
        rows: list[tuple] = []
        for row in pack_partition(documents, contexts, TaskContext.get().partitionId()):
            rows.append(row)
            if len(rows) == 20_000:
                yield to_batch(rows)
                rows = []
        if rows:
            yield to_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)
