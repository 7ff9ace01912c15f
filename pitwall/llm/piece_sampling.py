"""Sampled segmentations of texts into SentencePiece pieces, and their exact decoding.

Each text has many segmentations. One is drawn by forward filtering and backward sampling: forward sums of weights over the lattice of
pieces, then pieces drawn from the end to the start in proportion to what leads to them. Random numbers are hashes of the row's key and the place
in the text, so a row always gets the same pieces, whatever task reads it.

No piece reaches from one word into the next, so the lattice falls apart into words. Forward sums are made once for each distinct word of a
block, for all words side by side, and so are the draws.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shingles import mix

SPACE = "▁"
WORD = re.compile(f"{SPACE}{{1,16}}[^{SPACE}]{{0,40}}|[^{SPACE}]{{1,40}}")  # longer words and runs of spaces are cut
ESCAPED = "\udc81"  # stands for a text's own SPACE; no valid text has a lone surrogate
BLOCK_CHARS = 1 << 20
BLOCK_WORDS = 200_000
STEADY = 16.0
BYTES_WEIGHT = 1e-6  # of a character that only bytes can spell
FILTER_BITS = 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class Sampler:
    """Pieces of a SentencePiece model file, with a weight that falls with their rank: 1 / (rank + STEADY) ** sharpness."""

    def __init__(self, path: str, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.pieces = {p: (i, (i + STEADY) ** -sharpness) for p, i in plain.items()}
        self.longest = max(map(len, self.pieces))
        self.factors = mix(np.arange(1, self.longest + 1, dtype=np.uint64)) | np.uint64(1)
        hashes = np.array([(mix(code_points(p)[::-1].astype(np.uint64) + np.uint64(1)) * self.factors[:len(p)]).sum(dtype=np.uint64) for p in self.pieces])
        order = np.argsort(hashes)
        numbers, weights = zip(*self.pieces.values(), strict=True)
        self.hashes, self.ids, self.weights = hashes[order], np.array(numbers, np.int32)[order], np.array(weights)[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)  # first bits of the hashes; most strings that are no piece fail here
        self.known[hashes >> np.uint64(64 - FILTER_BITS)] = True
        self.surface = [b""] * len(ids)
        for p, i in plain.items():
            self.surface[i] = p.replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            self.surface[i] = bytes([b])

    def lattice(self, codes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each state (a place in a word; 0 is its start) and each length: the piece of that length that ends there, and the cumulative
        forward weight of the pieces up to that length. Pieces below 0 are characters that only bytes can spell."""
        pieces, sums = np.full((len(codes), self.longest), -1, np.int32), np.zeros((len(codes), self.longest))
        mixed, state = mix(codes.astype(np.uint64) + np.uint64(1)), np.flatnonzero(place)
        hashes = np.zeros(len(state), np.uint64)
        for i, factor in enumerate(self.factors):
            long = place[state] > i
            state, hashes = state[long], hashes[long]
            hashes += mixed[state - i] * factor
            likely = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
            same = self.hashes[at] == hashes[likely]
            hit, at = state[likely[same]], at[same]
            pieces[hit, i], sums[hit, i] = self.ids[at], self.weights[at]
        unknown = np.flatnonzero((place > 0) & (pieces[:, 0] < 0))
        pieces[unknown, 0], sums[unknown, 0] = -1 - codes[unknown].astype(np.int32), BYTES_WEIGHT
        forward, back = np.ones(len(codes)), np.arange(1, self.longest + 1)
        order = np.argsort(place, kind="stable")
        for now in np.split(order, np.cumsum(np.bincount(place)))[1:-1]:
            reached = np.cumsum(forward[np.maximum(now[:, None] - back, 0)] * sums[now], axis=1)
            sums[now], forward[now] = reached, reached[:, -1]
        return pieces, sums

    def draw(self, words: list[str], seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each has. Each word has its own seed."""
        numbers: dict[str, int] = {}
        word = np.array([numbers.setdefault(w, len(numbers)) for w in words])
        sizes = np.fromiter(map(len, numbers), np.int64) + 1
        first = np.cumsum(sizes) - sizes
        pieces, sums = self.lattice(code_points("\0" + "\0".join(numbers)), np.arange(sizes.sum()) - np.repeat(first, sizes))
        state, start, going, drawn = (first + sizes - 1)[word], first[word], np.arange(len(word)), []
        while len(going):
            seed = mix(seed + np.uint64(1))
            reached = sums[state]
            size = (reached <= (reached[:, -1] * ((seed >> np.uint64(12)) * 2.0 ** -52))[:, None]).sum(axis=1)
            drawn.append((going, pieces[state, size]))
            state = state - size - 1
            more = state > start[going]
            state, going, seed = state[more], going[more], seed[more]
        owner, ids = (np.concatenate(x) for x in zip(*drawn[::-1], strict=True))  # last drawn comes first in its word
        order = np.argsort(owner, kind="stable")
        return self.spell(ids[order], owner[order], len(words))

    def encode(self, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
        """Ids of each text, drawn with its seed."""
        split = [WORD.findall(SPACE + t.replace(SPACE, ESCAPED).replace(" ", SPACE)) for t in texts]
        counts, words = np.array([len(x) for x in split]), list(chain.from_iterable(split))
        owner = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        seed = mix(np.array(seeds, np.uint64)[owner] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        blocks = [self.draw(words[i:i + BLOCK_WORDS], seed[i:i + BLOCK_WORDS]) for i in range(0, len(words), BLOCK_WORDS)]
        ids, sizes = (np.concatenate(x) for x in zip(*blocks, strict=True))
        ends = np.cumsum(sizes)[np.cumsum(counts) - 1]
        return np.split(ids, ends[:-1])

    def spell(self, ids: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their UTF-8 bytes; also count the ids of each word."""
        unknown = ids < 0
        if unknown.any():
            spelled = [[self.bytes[b] for b in chr(-1 - i).replace(ESCAPED, SPACE).encode()] for i in ids[unknown].tolist()]
            times = np.ones(len(ids), np.int64)
            times[unknown] = [len(x) for x in spelled]
            ids, owner = np.repeat(ids, times), np.repeat(owner, times)
            ids[np.repeat(unknown, times)] = list(chain.from_iterable(spelled))
        return ids, np.bincount(owner, minlength=words)

    def decode(self, ids: list[int]) -> str:
        """The text, without the space put before it."""
        return b"".join(map(self.surface.__getitem__, ids))[1:].decode()


_samplers: dict[tuple[str, float], Sampler] = {}  # of this worker; they outlive a task


def sample_pieces(docs: DataFrame, model: str, key: str = "doc_id", sharpness: float = 1.0) -> DataFrame:
    """``key``, n_bytes, ids (the sampled pieces) and lossless (whether they decode to the very text) for every row.

    Null texts count as empty, and have the one piece that stands for a leading space. Rows with equal keys and texts get equal pieces. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (model, sharpness) not in _samplers:
            _samplers[model, sharpness] = Sampler(model, sharpness)
        sampler = _samplers[model, sharpness]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            edges = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // BLOCK_CHARS)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(texts)], strict=True):
                if a == b:
                    continue
                seeds = (batch.column(2).slice(a, b - a).to_numpy().view(np.uint64)).tolist()
                ids = sampler.encode(texts[a:b], seeds)
                exact = [sampler.decode(i.tolist()) == t for i, t in zip(ids, texts[a:b], strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array([len(t.encode()) for t in texts[a:b]], pa.int64()),
                                                  pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32))), pa.array(exact)],
                                                 names=[key, "n_bytes", "ids", "lossless"])

    rows = docs.select(key, "text", F.xxhash64(key).alias("_seed"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_bytes long, ids array<int>, lossless boolean")
