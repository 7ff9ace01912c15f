"""Benchmark contamination against a search of every window in every document, on small invented texts."""

import random
import re

import pytest

from pitwall.llm import decontamination

SCHEMA = "doc_id long, text string, n_words long, item_id string, slot long"


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def search(text, items, size):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for window in [w[i:i + size] for i in range(max(1, len(w) - size + 1))] if w else []:
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item_id or "")
    return len(own), len(hit), len(found), sorted(found)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["to", "be", "or", "not", "Éé", "x1", "that", "is"]) for _ in range(n))
    return [("10", text(14)), ("9", text(30)), ("9", text(12)), ("a", "To be"), ("b", "not, NOT not"), ("c", None), ("d", " .\n"),
            (None, text(10)), ("e", "a a a a a a a a a a a a")]


def made_up_documents(items):
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choice(["to", "be", "or", "not", "other", "words", "É"]) for _ in range(n))
    out = [None, "", "--", "to", "a " * 25, "TO\x00be", filler(3000)]
    for _, text in items:
        parts = (text or "").split()
        i = rng.randint(0, max(0, len(parts) - 11))
        out += [text, f"{filler(5)} {text} {filler(5)} {text}", filler(20) + "\n" + "; ".join(parts[i:i + 11]).upper()]
    return out + [out[-1]]


@pytest.mark.parametrize("size", [3, 10])
def test_contamination_equals_a_search_of_all_windows(spark, items, size):
    rows = [(i, t, 1, "x", 1) for i, t in enumerate(made_up_documents(items))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.item_ids) for r in decontamination.find_contamination(docs, benchmark, size).collect()}
    assert got == {i: search(t, items, size) for i, t, *_ in rows}
    assert any(x[1] for x in got.values()) and any(x[0] and not x[1] for x in got.values())


def test_repeated_rows_shared_ids_and_empty_tables(spark, items):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(None, "to be"), (None, "to be"), (1, "to be"), (1, "so to be it"), (1, "nothing")], "doc_id long, text string")
    got = sorted((r.n_words, r.n_hit) for r in decontamination.find_contamination(docs, benchmark).collect())
    assert got == [(1, 0), (2, 2), (2, 2), (2, 2), (4, 2)]
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in decontamination.find_contamination(docs, benchmark.limit(0)).collect()} == {0}
