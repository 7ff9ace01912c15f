"""Token ids of words, from a tokenizer file, with a cache in every Python worker.

A tokenizer that drops white space and never joins letters with other characters gives a text the
ids of its words, one after another. Words repeat far more than texts do, so each worker encodes a
word once and then only looks it up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from typing import Any

import numpy as np

from pitwall.llm.frames import word_blocks

# Pre-tokenizer pattern of vocabularies whose words are letters, single digits or other signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SIGNS = r"!-/:-@\[-`{-~"
# Letters that keep to themselves under NFC and lower-casing, then ASCII signs.
ASCII_WORD = re.compile(rf"([A-Za-z]+)([{SIGNS}]*)".encode())
LATIN_WORD = re.compile(rf"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([{SIGNS}]+)")
LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
CACHED_WORDS = 800_000


def has_separate_words(path: str) -> bool:
    """Whether the tokenizer file encodes a text as the sequence of its words, whatever their case."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    first = steps[0]
    special = [t["content"] for t in spec["added_tokens"] if t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])]
    normalizer = spec["normalizer"] or {}
    lowers = any(n.get("type") == "Lowercase" for n in [normalizer, *normalizer.get("normalizers", [])])
    return (lowers and first.get("type") == "Split" and first["pattern"].get("Regex") == WORD_PATTERN
            and first["behavior"] == "Removed" and first["invert"] and not special
            and spec["post_processor"] is None)


def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def word_parts(word: bytes) -> tuple[bytes, ...] | None:
    """Shorter words with the same ids when put together, or None. Many words differ only in capitals
    or in the signs behind them."""
    if plain := ASCII_WORD.fullmatch(word):
        letters, signs = plain.groups()
        if signs:
            return letters, signs
        return None if letters.islower() else (letters.lower(),)
    if not word.isascii() and (latin := LATIN_WORD.fullmatch(word.decode())):
        return latin[1].encode(), latin[2].encode()
    return None


class WordCache(dict):
    """Word (UTF-8 bytes without ASCII white space) -> what ``encode`` gives for it, where ``join``
    puts the values of parts together. At half of ``limit`` words it starts afresh from ``first``, and words
    that come up again take their values from the half before."""

    def __init__(self, encode: Callable[[bytes], Any], join: Callable, first: dict | None = None,
                 limit: int = CACHED_WORDS):
        super().__init__(first or {})
        self.encode, self.join, self.first, self.limit = encode, join, first or {}, limit
        self.older: dict = {}

    def __missing__(self, word: bytes):
        if (value := self.older.get(word)) is None:
            parts = word_parts(word)
            value = self.join([self[p] for p in parts]) if parts else self.encode(word)
        if len(self) >= max(self.limit // 2, len(self.first) + 1):
            self.older = dict(self)
            self.clear()
            self.update(self.first)
        self[word] = value
        return value

    def of(self, text: bytes):
        """The value of a whole text."""
        return self.join([self.join(map(self.__getitem__, block.split())) for block in word_blocks(text)])


class TextEncoder:
    """The ids that a tokenizer file's library gives, as bytes of 32-bit little-endian integers."""

    def __init__(self, path: str):
        self.tokenizer, self.separate = load_tokenizer(path), has_separate_words(path)
        # What the model sees of each letter: some tokenizers put other signs in place of its bytes.
        self.signs = {i: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(i))[0][0]
                      for i in range(0x250) if self.separate and LATIN_LETTERS.fullmatch(chr(i))}

    def encode(self, text: bytes) -> bytes:
        word = text.decode()
        if self.separate and word == word.lower() and LATIN_LETTERS.fullmatch(word):
            ids = [t.id for t in self.tokenizer.model.tokenize(word if text.isascii() else word.translate(self.signs))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def length(self, text: bytes) -> int:
        return len(self.encode(text)) // 4


def id_encoder(path: str) -> Callable[[bytes], bytes]:
    """A function from whole texts to their ids."""
    encoder = TextEncoder(path)
    return WordCache(encoder.encode, b"".join).of if encoder.separate else encoder.encode
