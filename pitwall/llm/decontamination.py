"""Benchmark passages in training documents, found by a prefix-filtered set join.

A benchmark item is a series of windows of consecutive words. A document contains a window only if it
contains every word of it, so the window's rarest word is all the prefix that a join needs: documents
meet a window at the places of that word alone. Places where the window doesn't fit into the document
are left out, and the rest is compared word by word. Everything is built from Spark's own expressions.

How rare a word is, and whether any window has it as its prefix, is looked up by a slot that its hash
selects. There are ``SLOTS`` slots however large the benchmark is, so the list of them can always be
broadcast; words that share a slot by chance are told apart by the join on the word itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.frames import save

SLOTS = 1 << 20
CAPITALS = "".join(map(chr, range(65, 91)))
# All ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.
    Null has none."""
    is_ascii = F.octet_length(text) == F.length(text)
    lower = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS))


def with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each window (``words``) its rarest word in all documents, ``word``, and the word's place in it, ``place``."""
    # The outer form keeps the optimizer from adding a filter that would split every text once more.
    counts = (docs.select(F.explode_outer(words_of(F.col("text"))).alias("word"))
              .groupBy(slot(F.col("word")).alias("slot")).agg(F.count(F.lit(1)).alias("n")))
    ranked = (windows.select("window_id", F.posexplode("words").alias("place", "word"))
              .withColumn("slot", slot(F.col("word"))).join(counts, "slot", "left")
              .groupBy("window_id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("_first")))
    # A window with a word that no document has can't occur anywhere.
    return windows.join(ranked.where("_first.n > 0"), "window_id").select("window_id", "words", "_first.word", "_first.place")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Each item's windows of ``size`` words, or all its words if it has fewer: columns item_id, words."""
    found = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("_all")).where(F.size("_all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_all") - size + 1, F.lit(1)))
    return found.select("item_id", "_all", F.explode(starts).alias("_start")).select("item_id", F.slice("_all", F.col("_start"), size).alias("words"))


def text_key() -> list[Column]:
    """What tells documents apart: equal rows share it, and rows with one id but different texts don't."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def find_windows(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Every place where a document has a window: columns doc_id, text_hash, start (in words, from 0), length, window_id."""
    prefixes = save(with_rarest_word(windows, docs), "prefixes")
    wanted = prefixes.select(slot(F.col("word")).alias("slot")).distinct()  # at most SLOTS rows
    places = (docs.select(*text_key(), words_of(F.col("text")).alias("_all"))
              .select("doc_id", "text_hash", "_all", F.size("_all").alias("n_words"), F.posexplode_outer("_all").alias("at", "word"))
              .withColumn("slot", slot(F.col("word"))).join(F.broadcast(wanted), "slot", "left_semi"))
    first = F.greatest(F.col("at") - (size - 1), F.lit(0))
    nearby = places.select("doc_id", "text_hash", "n_words", "at", "word", first.alias("first"), F.slice("_all", first + 1, 2 * size - 1).alias("nearby"))
    start, length = F.col("at") - F.col("place"), F.size("words")
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    return (nearby.join(prefixes, "word")
            .where(F.when(fits, F.slice("nearby", start - F.col("first") + 1, length) == F.col("words")).otherwise(False))
            .select("doc_id", "text_hash", start.alias("start"), length.alias("length"), "window_id"))


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_words, n_hit (words inside any occurrence of a window), n_items (items with
    windows that occur) and item_ids (theirs as strings, sorted).

    ``items`` needs item_id and text. Items without words occur nowhere. Items that repeat count once, and those without an id are
    listed as the empty string. Null and empty texts have no words. Rows of ``docs`` that repeat each get the same result; columns
    other than these don't matter."""
    by_item = item_windows(items.withColumn("item_id", F.coalesce(F.col("item_id").cast("string"), F.lit(""))), size)
    windows = save(by_item.select("words").distinct().withColumn("window_id", F.monotonically_increasing_id()), "windows")
    hits = save(find_windows(docs, windows, size), "hits")
    key = ["doc_id", "text_hash"]
    covered = (hits.select(*key, "start", "length").distinct()
               .select(*key, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
               .groupBy(*key).agg(F.count(F.lit(1)).alias("n_hit")))
    named = (hits.select(*key, "window_id").distinct()
             .join(by_item.join(windows, "words").select("window_id", "item_id").distinct(), "window_id")
             .groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    found = covered.alias("c").join(named.alias("i"), same_document("c", "i")).select("c.*", "i.item_ids")
    sized = docs.select(*text_key(), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (sized.alias("d").join(found.alias("f"), same_document("d", "f"), "left")
            .select("d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))
