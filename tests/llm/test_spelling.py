"""Spelling variants against all pairs of words, on small invented texts."""

import itertools
import random
import re
from collections import Counter

import pytest

from pitwall.llm import jobs, spelling

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_texts() -> list[str | None]:
    """Invented words with random edits, so that some stand for others over several steps."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abéö", k=n)) for n in (6, 7, 7, 8, 9, 12, 15) for _ in range(6)]
    out = []
    for _ in range(3000):
        w = rng.choice(words[:rng.randint(1, len(words))])
        for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
            i = rng.randrange(len(w))
            w = w[:i] + rng.choice(["", "a", "b", "é", w[i] + "ö"]) + w[i + 1:]
        out.append(w.upper() if rng.random() < 0.2 else w)
    texts = [" ".join(out[i:i + 300]) for i in range(0, 2700, 300)]
    steps = "someword " * 400 + "somewort " * 30 + "somwort " * 2
    return [None, "", " \n", "ab1cd 2", "x" * 5000, steps, *texts, texts[0], "-".join(out[2700:])]


@pytest.mark.parametrize("form", [spelling.plain_word, jobs.with_missing_letters])
def test_variants_equal_all_pairs(spark, form):
    import zlib

    rows = [(i, t, "other", 1) for i, t in enumerate(made_up_texts())]
    counts = Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            counts[form(run, zlib.crc32(f"{i}:".encode()))] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if abs(len(a) - len(b)) < 2 and one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    forms = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    expected = {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert any(root(w) != v for w, v in forms.items())
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = spelling.spelling_variants(docs, form=form).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None, None, "w", 1), (1, "short words", "w", 1)], SCHEMA)).count() == 0


def test_repeated_rows_and_rows_without_id_count_each_time(spark):
    docs = spark.createDataFrame([(None, "spelling speling spelling", "w", 1)] * 6, SCHEMA)
    got = {r.word: (r.n, r.form, r.n_near) for r in spelling.spelling_variants(docs, factor=2).collect()}
    assert got == {"spelling": (12, None, 1), "speling": (6, "spelling", 1)}
