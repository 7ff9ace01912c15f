"""Exact token counts of texts, without moving any text or word between machines.

Two tiers of word lengths serve the map tasks. The first is a compact table of frequent words,
broadcast once: the whole words of the tokenizer's own vocabulary, so its size is bounded by the
vocabulary and doesn't depend on the corpus. Words that it misses are encoded by the tokenizer's
library and kept in a cache of each Python worker. Both tiers only save time; every count equals
the library's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.frames import fresh_name, text_bytes
from pitwall.llm.words import TextEncoder, WordCache

WORD_END = "</w>"


def frequent_words(path: str) -> dict[bytes, int]:
    """Lengths of the ASCII words that are entries of the vocabulary themselves."""
    encoder = TextEncoder(path)
    if not encoder.separate:
        return {}
    words = [w.removesuffix(WORD_END).encode() for w in encoder.tokenizer.get_vocab() if w.endswith(WORD_END)]
    return {w: encoder.length(w) for w in words if w.isalpha() and w.isascii()}


def length_counter(path: str, frequent: dict[bytes, int]) -> Callable[[bytes], int]:
    """A function from whole texts to their number of ids."""
    encoder = TextEncoder(path)
    return WordCache(encoder.length, sum, frequent).of if encoder.separate else encoder.length


_counters: dict[str, Callable[[bytes], int]] = {}  # of this worker; they outlive a task


def count_tokens(docs: DataFrame, tokenizer: str, out: str = "n_tokens", text: str = "text") -> DataFrame:
    """Add ``out``: how many ids the tokenizer's library gives the whole text, without special
    tokens around it. ``tokenizer`` is a file that every worker can open. Null and empty texts have
    0 tokens. Rows and other columns stay as they are; a column named ``out`` is replaced."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(tokenizer))
    kept = docs.drop(out)
    name = fresh_name(kept.columns, "_n_tokens")
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _counters:
            _counters[tokenizer] = length_counter(tokenizer, frequent.value)
        length = _counters[tokenizer]
        for batch in batches:
            counts = [length(x) for x in text_bytes(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                             names=[*batch.schema.names, name])

    return kept.mapInArrow(count, schema).withColumnRenamed(name, out)


def token_report(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (count_tokens(sized, tokenizer)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
