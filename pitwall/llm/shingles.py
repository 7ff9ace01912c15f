"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np

from pitwall.llm.frames import word_blocks

FACTOR = 0xD1342543DE82EF95  # odd, so that every power has an inverse
# A random number for each byte, and none for white space.
BYTE_VALUES = np.random.default_rng(77).integers(1, 1 << 63, 256, np.uint64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES[IS_SPACE] = 0


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of FACTOR and of its inverse, modulo 2 ** 64."""
    factors = np.ones((2, size), np.uint64)
    factors[0, 1:], factors[1, 1:] = np.uint64(FACTOR), np.uint64(pow(FACTOR, -1, 1 << 64))
    return tuple(np.multiply.accumulate(factors, axis=1, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def block_hashes(text: bytes) -> np.ndarray:
    """The hash of each word of a block: its bytes' numbers times rising powers, as differences of one running sum over the block."""
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    rising, falling = powers(1 << max(12, len(codes).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[codes] * rising[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * falling[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process, where words are what stands between ASCII white space."""
    parts = [block_hashes(block) for block in word_blocks(text)]
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Distinct runs of ``words`` words, after lower-casing A-Z and splitting at ASCII white space. A text
    with fewer words is one shingle; one without words has none."""
    hashes = word_hashes(text.lower())
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mix(total))


def is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least ``percent`` hundredths of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)
