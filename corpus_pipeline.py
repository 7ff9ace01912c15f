"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes each result to the cluster's shared folder and reads it
again for the next stage, so a lost executor never costs more than one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import exact_dedup, frames, jobs, near_dedup, packing, quality, suffix_dedup


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    score = frames.fresh_name(docs.columns, "score")
    model = jobs.quality_model(docs, folder)
    return quality.with_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words out of texts that occur elsewhere too. Those of 400 bytes go as well: long words, and scripts without
    spaces, fill a passage with few words."""
    return suffix_dedup.drop_repeats(docs, suffix_dedup.Strings(51, words=True), suffix_dedup.LONG_BYTES)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = jobs.documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = frames.save(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
