"""Corpus operators against brute force, exact round trips and held-out labels, on small invented texts."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import (
    exact_dedup,
    fingerprints,
    near_dedup,
    packing,
    piece_sampling,
    pseudo_likelihood,
    quality,
    sharding,
    suffix_dedup,
    token_counts,
)

SCHEMA = "doc_id long, text string, source string, n_chars long, score double, spans string, _file int, file string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    """Texts of random words with copies, near copies, a shared passage, repetitions and odd characters."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeénß", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(90)
    near = [" ".join(w if i != k else "other" for i, w in enumerate(base.split())) for k in range(0, 60, 4)]
    return [None, "", " \n\t", "one", "Two words!", base, base.upper(), base, *near, passage + " " + text(40), text(60) + " " + passage,
            "na " * 700, text(6000), "x" * 3000, "a ▁ b\x00c 😀  don't <|endoftext|> ΑΣ.", *[text(rng.randint(1, 200)) for _ in range(40)]]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "hot" if i % 3 else None, len(t or ""), 0.0, "s", 1, "f") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library_ids(rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(TOKENIZER).encode
    return {r[0]: encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_token_counts_equal_the_library(docs, nothing, library_ids):
    got = {r.doc_id: r.n_tokens for r in token_counts.token_report(docs, TOKENIZER, 100).collect()}
    assert got == {k: len(v) for k, v in library_ids.items()}
    assert token_counts.count_tokens(nothing, TOKENIZER).count() == 0
    assert token_counts.count_tokens(docs, TOKENIZER, out="score").columns[-1] == "score"


def test_packing_is_an_exact_partition_of_all_ids(docs, nothing, library_ids):
    pieces = packing.pack_documents(docs, TOKENIZER).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = [*library_ids[doc_id], 2]
        assert (own.length.cumsum() - own.length == own.start).all() and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        for p in own.itertuples():
            assert zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes()) == p.ids_crc32
    assert set(pieces.doc_id) == set(library_ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.length.cumsum() - own.length == own.offset).all() and own.length.sum() <= own.context.iloc[0]
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def test_shards_hold_equal_bytes_and_gapless_slots(spark, docs, nothing):
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(id % 97 as int)) as text", "if(id % 3 = 0, 'hot', string(id % 20)) as source")
    got = sharding.shard_documents(many.union(many.limit(5)), ["source", "doc_id"], shards=7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3005 and len(sizes) == 7 and sizes.max() - sizes.min() < 4 * 112
    assert all(sorted(x) == list(range(len(x))) for _, x in got.groupby("shard").slot)
    assert sharding.shard_documents(docs, ["source", "n_chars"], target_bytes=10_000).select("shard").distinct().count() > 3
    assert sharding.shard_documents(nothing, ["source"], shards=4).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: text[:1]])
def test_exact_copies_even_when_digests_clash(docs, rows, digest):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1] or "").encode().lower()].append(r[0])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs, digest).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_rows_that_repeat_leave_one_row(docs, nothing, rows):
    left = exact_dedup.drop_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert left.count() == len({(r[1] or "").encode().lower() for r in rows})
    assert exact_dedup.drop_copies(nothing).count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_equal_all_pairs(docs, rows, words):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets, label = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((label[a], label[b]))
                label = {k: x if v == y else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.find_near_copies(docs, words).collect()}
    assert got == {k: (len(sets[k]), label[k], label[k] == k) for k in sets}


def test_near_copies_without_ids_or_rows_stay(spark, nothing):
    odd = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (2, None)], "doc_id long, text string")
    assert near_dedup.drop_near_copies(odd).count() == 4
    assert near_dedup.drop_near_copies(nothing).count() == 0


@pytest.mark.parametrize("limits", [(1 << 20, 1 << 22), (1 << 13, 1 << 10)])
def test_repeated_strings_equal_a_count_of_all(docs, rows, limits, monkeypatch):
    monkeypatch.setattr(suffix_dedup.find_repeats, "__defaults__", limits)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    counts = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    expected = {}
    for k, t in texts.items():
        covered = np.zeros(len(t) + 1, np.int8)
        for i in range(len(t) - 399):
            if counts[t[i:i + 400]] > 1:
                covered[i:i + 400] = 1
        kept = bytes(b for b, c in zip(t, covered, strict=False) if not c)
        expected[k] = len(t), int(covered.sum()), int((np.diff(covered, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()
    assert {r[0]: tuple(r[1:]) for r in suffix_dedup.repeat_report(docs).collect()} == expected


def test_shared_runs_of_words_go_however_short_the_words(spark):
    # Made up: short words, so that 51 of them are far from 400 bytes, and a passage without spaces.
    passage, fifty, solid = (" ".join(f"{k}{i}" for i in range(n)) for k, n in (("p", 51), ("f", 50), ("s", 150)))
    solid = solid.replace(" ", "")
    texts = [f"one two {passage} three", f"four\n{passage.replace(' ', '  ')}\nfive", f"six {fifty} seven", f"eight {fifty} nine", f"a{solid}", f"b{solid}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert {r.doc_id: r.text.split() for r in cut.collect()} == {
        0: ["one", "two", "three"], 1: ["four", "five"], 2: texts[2].split(), 3: texts[3].split(), 4: ["a"], 5: ["b"]}


@pytest.mark.parametrize("limits", [(1 << 20, 1 << 22), (1 << 13, 1 << 10)])
def test_repeated_runs_of_words_equal_a_count_of_all(docs, rows, limits, monkeypatch):
    monkeypatch.setattr(suffix_dedup.find_repeats, "__defaults__", limits)
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    counts = Counter(tuple(w[i:i + 51]) for w in words.values() for i in range(len(w) - 50))
    expected = {}
    for k, w in words.items():
        covered = {j for i in range(len(w) - 50) if counts[tuple(w[i:i + 51])] > 1 for j in range(i, i + 51)}
        expected[k] = [x.decode() for i, x in enumerate(w) if i not in covered]
    cut = suffix_dedup.drop_repeats(docs, suffix_dedup.Strings(51, words=True))
    assert {r.doc_id: [x.decode() for x in (r.text or "").encode().split()] for r in cut.collect()} == expected


def test_cut_texts_keep_columns_and_whole_characters(docs, nothing):
    cut = suffix_dedup.drop_repeats(docs)
    assert cut.schema.names == docs.schema.names and cut.count() == docs.count()
    assert cut.where("length(text) != n_chars").count() == 0
    assert suffix_dedup.cut_characters("aéb", [(0, 2)]) == "éb"
    assert suffix_dedup.drop_repeats(nothing).count() == 0


def test_fingerprints_and_edits(docs, nothing, rows):
    got = fingerprints.fingerprint_edits(docs).toPandas().set_index("doc_id")
    texts = [r[1] or "" for r in rows]
    for i, t in enumerate(texts):
        half, following = len(t) // 2, texts[(i + 1) % len(texts)]
        assert got.edited_sha256[i] == hashlib.sha256((t[:len(t) - half] + following[:half]).encode()).hexdigest()
    assert got.groupby(texts).fingerprint.nunique().max() == 1
    long = got[got.n_chars > 400].iloc[-15:]
    assert long.near_edited.mean() > 0.15 > long.near_next.mean()
    assert fingerprints.fingerprint_edits(nothing).count() == 0


def test_a_shared_passage_is_cut_alike_at_any_offset():
    rng = np.random.default_rng(1)
    a, b, c = (bytes(rng.integers(97, 120, n, np.uint8)) for n in (5000, 37, 611))
    one, other, unlike = fingerprints.fingerprints([a, b + a + c, bytes(rng.integers(97, 120, 5000, np.uint8))])
    assert fingerprints.likeness(one, other) > 0.6 and fingerprints.likeness(one, unlike) < 0.1


def test_sampled_pieces_decode_to_the_text(docs, nothing, rows):
    got = {r.doc_id: r for r in piece_sampling.sample_pieces(docs, PIECES).collect()}
    assert len(got) == len(rows) and all(r.lossless for r in got.values())
    again = {r.doc_id: r.ids for r in piece_sampling.sample_pieces(docs.coalesce(1), PIECES).collect()}
    assert again == {k: r.ids for k, r in got.items()}
    assert piece_sampling.sample_pieces(nothing, PIECES).count() == 0


def test_sampling_follows_the_weights_of_all_segmentations():
    sampler = piece_sampling.Sampler(PIECES, 1.0)

    def weights(rest):
        if not rest:
            return {(): 1.0}
        return {(p[0], *tail): p[1] * w for n in range(1, len(rest) + 1) if (p := sampler.pieces.get(rest[:n]))
                for tail, w in weights(rest[n:]).items()}

    every = weights("▁then")
    drawn = Counter(tuple(x.tolist()) for x in sampler.encode(["then"] * 20_000, list(range(20_000))))
    for ids, w in every.items():
        assert abs(drawn[ids] / 20_000 - w / sum(every.values())) < 0.02


def test_quality_on_held_out_texts(spark, nothing):
    good = lambda i: " ".join(random.Random(i).choices(["the", "red", "fox", "ran", "far", "and", "slept", "well"], k=40))
    texts = spark.createDataFrame([(i, good(i) if i % 2 else good(i).upper().replace(" ", "!! ")) for i in range(400)], "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    model = quality.train_quality_model(texts, labels.where("doc_id < 200"))
    scored = quality.with_quality(texts.where("doc_id >= 200"), model).toPandas()
    assert ((scored.score >= 0.5) == (scored.doc_id % 2 == 1)).mean() > 0.97
    alone = quality.train_quality_model(nothing, labels.limit(0))
    assert quality.with_quality(spark.createDataFrame([(1, None)], "doc_id long, text string"), alone).first().score == 0.5


def test_known_words_keep_their_vectors_after_many_unknown_shapes():
    vectors = quality.WordVectors({b"one": np.full(quality.WIDTH, 1.0), b"two": np.full(quality.WIDTH, 2.0)})
    rows = {w: vectors[w] for w in (b"a!", b"b?", b"c;", b"D:", b"one", b"two")}
    assert {w: vectors.table[i, 0] for w, i in rows.items()} == {b"a!": 0, b"b?": 0, b"c;": 0, b"D:": 0, b"one": 1, b"two": 2}


def test_language_model_prefers_the_corpus_order(spark, nothing):
    cycle = ["the", "red", "fox", "ran", "far"]
    texts = spark.createDataFrame([(i, " ".join(cycle * 60)) for i in range(80)], "doc_id long, text string")
    weights = pseudo_likelihood.train(texts)
    mixed = " ".join(random.Random(2).choices(cycle, k=300))
    asked = spark.createDataFrame([(0, " ".join(cycle * 60)), (1, mixed), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudo_likelihood.score(asked, weights).collect()}
    assert got[0].mean_log_probability > got[1].mean_log_probability + 1
    assert (got[2].n_words, got[2].log_probability, got[2].mean_log_probability) == (0, 0.0, None)
    assert pseudo_likelihood.score(nothing, pseudo_likelihood.train(nothing)).count() == 0


def test_each_word_has_a_probability_of_its_own(spark, monkeypatch):
    # Made-up words; there are far more of them than classes, so many share the class of the common one.
    texts = ["common"] * 6000 + [f"junk{i}" for i in range(2000) for _ in range(1 + i % 2)]
    model = pseudo_likelihood.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = spark.createDataFrame(list(enumerate(["common", *[f"junk{i}" for i in range(2000)], "unseen"])), "doc_id long, text string")
    got = {r.doc_id: r.log_probability for r in pseudo_likelihood.score(asked, model).collect()}
    assert got[0] > max(v for k, v in got.items() if k) + 3
    assert sum(np.exp(v) for k, v in got.items() if k < 2001) < 1
    monkeypatch.setattr(pseudo_likelihood, "FREQUENT", 1)
    assert {r.doc_id: r.log_probability for r in pseudo_likelihood.score(asked, model).collect()} == pytest.approx(got)


def test_language_model_learns_from_every_word(spark):
    # Made up: one short text, whose first words say nothing about the order of the later ones.
    cycle = ["the", "red", "fox", "ran", "far"]
    text = " ".join(["x"] * 300 + cycle * 600)
    model = pseudo_likelihood.train(spark.createDataFrame([(text,)], "text string").coalesce(1))
    asked = spark.createDataFrame([(0, " ".join(cycle * 60)), (1, " ".join(random.Random(2).choices(cycle, k=300)))], "doc_id long, text string")
    got = {r.doc_id: r.mean_log_probability for r in pseudo_likelihood.score(asked, model).collect()}
    assert got[0] > got[1] + 1 and got[0] > -1


def test_class_probabilities_equal_a_direct_calculation():
    rng = np.random.default_rng(1)
    weights = {k: rng.normal(0, 0.5, s).astype(np.float32) for k, s in pseudo_likelihood.SHAPES.items()}
    digits, reach = pseudo_likelihood.DIGITS, pseudo_likelihood.REACH
    words = pseudo_likelihood.classes(rng.integers(0, 1 << 40, 9))
    context = weights["context"].reshape(2 * reach, digits ** 2 + 1, -1)
    total = 0.0
    for place in range(reach, len(words) - reach):
        near = [*words[place - reach:place], *words[place + 1:place + reach + 1]]
        hidden = np.tanh(sum(context[i][w] for i, w in enumerate(near)) + weights["inner"])
        first = np.exp(hidden @ weights["output"][:, :digits] + weights["first"])
        every = np.concatenate([first[i] / first.sum() * (e := np.exp(hidden @ weights["output"][:, digits:] + weights["second"][i])) / e.sum()
                                for i in range(digits)])
        assert every.sum() == pytest.approx(1, abs=1e-4)
        total += np.log(every[words[place]])
    assert pseudo_likelihood.log_probability(weights, words, np.arange(reach, len(words) - reach)) == pytest.approx(total, rel=1e-4)


def test_a_step_of_learning_follows_the_slope_of_the_likelihood():
    rng = np.random.default_rng(2)
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in pseudo_likelihood.SHAPES.items()}
    words = pseudo_likelihood.classes(rng.integers(0, 40, 60))
    places = np.arange(pseudo_likelihood.REACH, 60 + pseudo_likelihood.REACH)
    squares = {k: np.full(s, 1e6, np.float32) for k, s in pseudo_likelihood.SHAPES.items()}  # so large that each step is RATE / 1000 of the slope
    after = {k: v.copy() for k, v in weights.items()}
    pseudo_likelihood.learn(after, squares, words, places)
    for name, before in weights.items():
        slope = (before - after[name]).astype(np.float64) * 1000 / pseudo_likelihood.RATE
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, sums = before[at], []
        for step in (0.01, -0.01):
            before[at] = value + step
            sums.append(-pseudo_likelihood.log_probability(weights, words, places) / 60)
        before[at] = value
        assert slope[at] == pytest.approx((sums[0] - sums[1]) / 0.02, rel=0.02)
