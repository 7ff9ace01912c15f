"""Derived tables and tokenizers that keep capitals, on small invented texts."""

import json
import os

import pytest
from pyspark.sql import functions as F

from pitwall.llm import exact_dedup, frames, token_counts
from pitwall.llm.words import has_separate_words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("derive", [
    lambda docs: docs.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))),
    lambda docs: docs.join(docs.sparkSession.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 7)], "doc_id long, other long"), "doc_id")])
def test_copies_from_one_row_of_a_file_are_told_apart(spark, scratch, derive):
    spark.createDataFrame([(1, "same text"), (2, "another")], "doc_id long, text string").write.parquet(f"{scratch}/docs")
    assert exact_dedup.drop_copies(derive(spark.read.parquet(f"{scratch}/docs"))).count() == 2


def test_tables_from_other_formats_and_plain_reads(spark, scratch):
    docs = spark.createDataFrame([(1, "same"), (2, "SAME"), (3, "other")], "doc_id long, text string")
    docs.write.json(f"{scratch}/json")
    docs.write.parquet(f"{scratch}/parquet")
    assert exact_dedup.drop_copies(spark.read.schema(docs.schema).json(f"{scratch}/json")).count() == 2
    plain = spark.read.parquet(f"{scratch}/parquet").where("doc_id > 1").select("text", "doc_id")
    assert frames.as_files(plain) is plain  # nothing is written for a plain read


def test_a_tokenizer_that_keeps_capitals_gets_whole_texts(spark, scratch):
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as f:
        spec = json.load(f)
    spec["normalizer"] = None
    path = f"{scratch}/capitals.json"
    with open(path, "w", encoding="utf-8") as f:
        json.dump(spec, f)
    assert has_separate_words(TOKENIZER) and not has_separate_words(path)
    docs = spark.createDataFrame([(1, "Some WORDS in Capitals")], "doc_id long, text string")
    expected = len(Tokenizer.from_file(path).encode("Some WORDS in Capitals", add_special_tokens=False).ids)
    assert token_counts.count_tokens(docs, path).first().n_tokens == expected
