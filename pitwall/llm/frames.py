"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import new_run_dir

SPACE = re.compile(rb"[ \t-\r]")
BLOCK_BYTES = 1 << 20


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The text in blocks cut at white space, so that splitting a very long text into words needs
    memory for one block only."""
    start = 0
    while len(text) - start > size:
        found = SPACE.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def fresh_name(taken: list[str], name: str) -> str:
    """``name``, or a variant of it that no column in ``taken`` has (Spark ignores case)."""
    lower = {x.lower() for x in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back. Later jobs
    start from these files, whichever executors are lost."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Steps of a plan that leave at most one row of each row that they read.
ROW_BY_ROW = ("Project", "Filter", "SubqueryAlias", "Relation", "LogicalRelation")


def as_files(docs: DataFrame) -> DataFrame:
    """``docs`` if it is a read of files that number their rows, at most with columns and filters on top, else the same rows written
    to the shared folder and read again. After a join or an explode, several rows would share one place in a file."""
    steps = docs._jdf.queryExecution().analyzed()
    while steps.nodeName().startswith(ROW_BY_ROW) and steps.children().size() == 1:
        steps = steps.children().head()
    if not steps.nodeName().startswith(ROW_BY_ROW):
        return save(docs, "rows")
    try:
        docs.select("_metadata.file_path", "_metadata.row_index")
        return docs
    except AnalysisException:
        return save(docs, "rows")


def with_row_locator(docs: DataFrame, file: str, row: str) -> DataFrame:
    """Add the file that holds each row and the row's number in it. They tell apart even rows that
    are equal in every column, and stay the same whenever the files are read again."""
    return as_files(docs).select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the time of a block."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
