"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

Words are joined by asymmetric q-chunks. The longer word of a pair contributes its two halves, two
disjoint chunks of which a single edit leaves at least one as it was. The other word contributes
every gram that could be such a half, at the chunk's own place or shifted by one. A half alone is
shared by very many words (endings above all), so the damaged half is cut in two once more by the
same rule, and a key holds a whole half and a half of the other. Words under one key then differ in
a quarter of their length at most, which keeps groups small in a vocabulary of any size. Pairs that
meet under a key are verified by their edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.frames import save, text_bytes, word_blocks

COUNTED_WORDS = 400_000  # that a task holds before it hands its counts on


def plain_word(run: str, doc: int) -> str:
    """A run of letters as it stands; ``doc`` is a checksum of the document's id."""
    return run


def count_words(docs: DataFrame, min_length: int = 7, form=plain_word) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs in all texts: columns word, n.

    Words are maximal runs of Latin letters (A-Z, and U+00C0 to U+00FF), of which only A-Z are
    lower-cased. ``form`` may turn a run into another word; it gets the run and the CRC-32 of
    "<doc_id>:". Each task adds up its own words first. Null texts have no words."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                doc = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for block in word_blocks(text):
                    for run, n in Counter(runs.findall(block.lower().decode())).items():
                        word = form(run, doc)
                        if len(word) >= min_length:
                            counts[word] += n
                    if len(counts) > COUNTED_WORDS:
                        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                        counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def chunk_keys(word: Column, length: Column) -> Column:
    """The four keys of ``word`` towards words of ``length`` letters: one half whole, and one half of the
    other. For ``length`` letters of its own these are its chunks, for one more its grams."""
    size, first = F.length(word), F.ceil(length / 2).cast("int")
    second = length - first

    def cut(part: int, whole: Column, start: Column, rest: Column, expected: Column) -> list[Column]:
        front = F.ceil(expected / 2).cast("int")
        back = expected - front
        return [F.xxhash64(length, F.lit(2 * part), whole, F.substring(word, start, front)),
                F.xxhash64(length, F.lit(2 * part + 1), whole, F.substring(word, start + rest - back, back))]

    return F.array(*cut(0, F.substring(word, F.lit(1), first), first + 1, size - first, second),
                   *cut(1, F.substring(word, size - second + 1, second), F.lit(1), size - second, first))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter: columns a, b. Each pair
    comes once, the longer word (of equal ones the later) as ``a``. ``words`` has one row per word, in ``word``."""
    word, length = F.col("word"), F.length("word")
    chunks = words.select(word.alias("a"), F.explode(chunk_keys(word, length)).alias("key"))
    grams = words.select(word.alias("b"), F.explode(F.concat(chunk_keys(word, length), chunk_keys(word, length + 1))).alias("key"))
    size_a, size_b = F.length("a"), F.length("b")
    return (chunks.join(grams, "key")
            .where(((size_a == size_b + 1) | ((size_a == size_b) & (F.col("a") > F.col("b")))) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b").distinct())


def common_forms(words: DataFrame, pairs: DataFrame, factor: int = 10) -> DataFrame:
    """Columns word, n, n_near, form, form_n: how many near words each word has, and the most frequent of them
    (the first in code-point order on ties) if it occurs at least ``factor`` times as often, else null."""
    ends = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    sided = pairs.select(F.explode(ends).alias("_p")).select("_p.*")
    counted = sided.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                       F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("_best"))
    common = -F.col("_best.rank") >= factor * F.col("n")
    return (words.join(best, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.when(common, F.col("_best.form")).alias("form"), F.when(common, -F.col("_best.rank")).alias("form_n")))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last word on the way from form to form, or the word itself. Counts grow by a factor with each
    step, so ways are short and never circle. Each pass doubles the steps that a word has gone."""
    moving = save(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = moving.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = save(moving.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                 F.col("_next").isNotNull().alias("moved")), "roots")
        moving = further.select("word", "root")
        if further.where("moved").isEmpty():
            return forms.join(moving, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10, form=plain_word) -> DataFrame:
    """Words of a corpus with the form and the root that each is a variant of: columns word, form, root, n, n_near, form_n.

    ``docs`` needs doc_id and text; other columns don't matter. Rows that repeat count each time. Texts that are null,
    empty or without long words add nothing, and an empty table gives no rows."""
    words = save(count_words(docs, min_length, form).where(F.col("n") >= min_count), "words")
    forms = save(common_forms(words, near_words(words), factor), "near-words")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
