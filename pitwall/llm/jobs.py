"""Corpus jobs: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    alignment,
    decontamination,
    exact_dedup,
    fingerprints,
    near_dedup,
    packing,
    piece_sampling,
    pseudo_likelihood,
    quality,
    sharding,
    spelling,
    suffix_dedup,
    token_counts,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a 2,048-token context."""
    return token_counts.token_report(documents(spark, folder), tokenizer_file(WORD_TOKENIZER), 2048)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of up to 4,096 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(WORD_TOKENIZER))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, close together in length, source and language."""
    return (sharding.shard_documents(documents(spark, folder), ["n_chars", "source", "lang", "doc_id"], shards=40)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, the number of copies, and the digest of its text."""
    return (exact_dedup.find_copies(documents(spark, folder))
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_model(docs: DataFrame, folder: str) -> quality.Network:
    """A quality model from the labels that aren't held out."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    return quality.train_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, by a model that has seen two thirds of the labels."""
    docs = documents(spark, folder)
    return (quality.with_quality(docs.select("doc_id", "text"), quality_model(docs, folder))
            .select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too."""
    return suffix_dedup.repeat_report(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one that stays of each."""
    return near_dedup.find_near_copies(documents(spark, folder), words=2)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited ones, with their likeness."""
    return fingerprints.fingerprint_edits(documents(spark, folder))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    return piece_sampling.sample_pieces(documents(spark, folder), tokenizer_file(PIECE_MODEL))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model trained on all of them."""
    docs = documents(spark, folder)
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))


def with_missing_letters(run: str, doc: int) -> str:
    """The run of letters, without one of them in every 31st pair of document and word: a corpus of known misspellings."""
    mark = zlib.crc32(run.encode(), doc)
    place = mark % len(run)
    return run if mark % 31 else run[:place] + run[place + 1:]


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, some of which lack a letter, with the common form that each stands for."""
    return spelling.spelling_variants(documents(spark, folder), form=with_missing_letters)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is also in a benchmark, and in which of its items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return (decontamination.find_contamination(documents(spark, folder), items)
            .select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer overlap in every document, and how usual these links are."""
    return alignment.align_tokens(documents(spark, folder), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL),
                                  lambda groups: hashlib.sha256(groups.encode()).hexdigest()).withColumnRenamed("groups", "groups_sha256")
