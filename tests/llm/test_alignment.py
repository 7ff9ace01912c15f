"""Token alignment against a direct comparison of all byte ranges, on small invented texts."""

import gc
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitwall.llm import alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, n_a long, block string"


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge_give_every_overlap_once(piece):
    rng = random.Random(piece)
    for _ in range(40):
        size = rng.randint(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size})) for _ in range(2))
        ends, in_a, in_b = alignment.merge_path(a, b, piece)
        assert ends.tolist() == sorted({*a.tolist(), *b.tolist()})
        starts = [np.append(0, x[:-1]) for x in (a, b)]
        overlaps = {(i, j) for i in range(len(a)) for j in range(len(b)) if max(starts[0][i], starts[1][j]) < min(a[i], b[j])}
        assert set(zip(in_a.tolist(), in_b.tolist(), strict=True)) == overlaps and len(ends) == len(overlaps)


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["the", "tokenization", "naïve", "don't", "x1234", "  ", "\n", "\t\t", "😀", "été,", "ΑΣ", "", "of", "<|endoftext|>", "<s>", " ", "\x00", "\x1c"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    return [None, "", " ", "   ", "a ", " a", "a ▁ b", "ﬁ ２", "x" * 500, "the the", "the the", *texts]


def direct(texts):
    """Ids, groups and links of each text from both libraries' tokens of the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    out = []
    for text in texts:
        full = " " + (text or "")
        x = a.encode(full, add_special_tokens=False)
        y = b.encode(text or "")
        lengths_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in y]
        lengths_a = [len(a.id_to_token(i)) for i in x.ids]  # one letter stands for one byte
        assert sum(lengths_a) == len(full.encode())
        if not text or "▁" in text or sum(lengths_b) != len(full.encode()):
            out.append(([], [], [], ""))
            continue
        ends_a, ends_b = np.cumsum(lengths_a).tolist(), np.cumsum(lengths_b).tolist()
        links = [(i, j) for i, e, n in zip(x.ids, ends_a, lengths_a, strict=True) for j, f, m in zip(y, ends_b, lengths_b, strict=True)
                 if max(e - n, f - m) < min(e, f)]
        cuts = sorted({*ends_a} & {*ends_b})
        groups = [",".join(str(i) for i, e in zip(x.ids, ends_a, strict=True) if low < e <= high) + "|"
                  + ",".join(str(i) for i, e in zip(y, ends_b, strict=True) if low < e <= high) for low, high in zip([0, *cuts], cuts, strict=False)]
        out.append((x.ids, y, links, ";".join(groups)))
    return out


@pytest.mark.parametrize("block", [1 << 23, 500])
def test_alignment_equals_a_comparison_of_all_ranges(spark, block, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    texts = made_up_texts()
    expected = direct(texts)
    count = Counter(pair for _, _, links, _ in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, t, 1, "b") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs, BYTES, PIECES).collect()}
    assert got == {i: (len(a), len(b), groups.count("|") if groups else 0, len(links), groups,
                       sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links))
                   for i, (a, b, links, groups) in enumerate(expected)}


def test_rows_that_repeat_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "the end", 1, "b")] * 3, SCHEMA)
    got = alignment.align_tokens(docs, BYTES, PIECES, describe=lambda groups: "known").collect()
    assert [(r.n_links, r.count_sum, r.groups) for r in got] == [(2, 6, "known")] * 3
    assert alignment.align_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_each_distinct_value_is_found_once():
    values, marks = np.array([3, 0, 3, 3, 5, 0]), np.zeros(6, np.int64)
    assert sorted(alignment.once(values, marks).tolist()) == [0, 3, 5]
    assert alignment.once(values[:0], marks).tolist() == []
    assert alignment.once(np.array([3]), marks).tolist() == [3]


def test_tokens_that_join_to_the_same_bytes_at_other_borders_spell_neither_text():
    tokens = [b"a", b"b", b"ab"]
    assert alignment.spells([[0, 1], [2]], tokens, [b"ab", b"ab"]) == [True, True]
    assert alignment.spells([[0], [1, 2]], tokens, [b"ab", b"ab"]) == [False, False]
    assert alignment.spells([[0], [], [2]], tokens, [b"a", b"b", b"ab"]) == [True, False, True]
    assert alignment.spells([], tokens, []) == []


def test_cycles_are_searched_only_between_blocks():
    during = []
    aligner = alignment.Aligner(BYTES, PIECES)
    rows, _ = alignment.align_block(aligner, ["the end", None], lambda groups: during.append(gc.isenabled()) or groups)
    assert during == [False] and gc.isenabled()
    assert [r["groups"].count("|") for r in rows] == [2, 0]


def test_words_take_their_own_part_of_the_groups_written_together():
    aligner = alignment.Aligner(BYTES, PIECES)
    alone = {w: aligner.align([w])[0] for w in ("the", "x1234", "", "a▁b")}
    assert alone["a▁b"] is None and aligner.align(["a▁b", "a▁b"]) == [None, None]
    words = ["a▁b", "the", "", "a▁b", "x1234", "the", "a▁b"]
    assert aligner.align(words) == [alone[w] for w in words]
