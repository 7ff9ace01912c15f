"""Hashes of words, on invented texts."""

import random

from pitwall.llm import frames, shingles


def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcé\x00", k=rng.randint(1, 6))).encode() for _ in range(3000)]
    text = b"".join(w + rng.choice([b" ", b"\n", b" \t "]) for w in words)
    hashes = shingles.word_hashes(text).tolist()
    assert len(hashes) == len(words) and len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes, strict=True)))
    monkeypatch.setattr(frames.word_blocks, "__defaults__", (100,))
    assert shingles.word_hashes(text).tolist() == hashes
    assert [shingles.word_hashes(w).tolist() for w in (b"", b" \n", words[0])] == [[], [], hashes[:1]]


def test_a_word_longer_than_a_block():
    a, b = shingles.word_hashes(b"x" * 3_000_000 + b" y x")[[0, 2]], shingles.word_hashes(b"x " + b"x" * 3_000_000)
    assert a.tolist() == b.tolist()[::-1]
