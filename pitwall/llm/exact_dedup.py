"""Exact deduplication as a stateful stream.

The state has one entry for each distinct text and never expires: the text's digest, the largest
doc_id that carries it, the place of that document's content (file and row), and the number of
copies. It lives in RocksDB on the executors' disks, with checkpoints in the shared folder. A task
adds up its copies before they are sent, so a text that a third of all rows share costs one row a task.

An equal digest is only a hit. The texts behind all hits are then compared byte for byte, and texts
that differ in spite of equal digests are told apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.frames import as_files, fresh_name, save, settings, text_bytes, with_row_locator
from pitwall.session import new_run_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without it each of many small stores reserves megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FILES_PER_BATCH = 1000


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def digests(rows: DataFrame, digest: Callable[[bytes], bytes], with_text: bool) -> DataFrame:
    """``content`` (lower-cased A-Z, on request) and ``digest`` for rows of (doc_id, file, row, text)."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = [x.lower() for x in text_bytes(batch.column("text"))]
            columns = [*batch.columns[:3], pa.array([digest(x) for x in folded], pa.binary())]
            if with_text:
                columns.append(pa.array(folded, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file", "row", "digest", "content"][:len(columns)])

    return rows.select("doc_id", "file", "row", "text").mapInArrow(
        fold, "doc_id long, file string, row long, digest binary" + ", content binary" * with_text)


def stream_groups(seen: DataFrame, work: str) -> DataFrame:
    """Feed the digests in ``seen`` (read from files) to the keyed state under ``work``: one row per digest with
    group_size and ``keep``, the document that stays. A stopped run goes on from its checkpoint."""
    spark = seen.sparkSession
    folders = sorted({f.rsplit("/", 1)[0] for f in seen.inputFiles()[:1]})
    if not folders:
        return spark.createDataFrame([], "digest binary, group_size long, keep struct<doc_id:long,file:string,row:long>")
    groups = (spark.readStream.schema(seen.schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(*folders)
              .groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("keep")))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work}/groups/batch={batch}")

    with settings(spark, STATE_STORE):
        query = (groups.writeStream.outputMode("update").option("checkpointLocation", f"{work}/state")
                 .trigger(availableNow=True).foreachBatch(write).start())
        query.awaitTermination()
    return (spark.read.parquet(f"{work}/groups").groupBy("digest")
            .agg(F.max("group_size").alias("group_size"), F.max("keep").alias("keep")))


def find_copies(docs: DataFrame, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """One row per row of ``docs``: doc_id, digest, file and row (where it lies), keep_id, group_size and kept.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row with the
    largest doc_id stays. Of rows that share that id too, the one last in the files stays. A null doc_id is
    smaller than any other. Other columns are ignored."""
    located = with_row_locator(docs.select(F.col("doc_id").cast("long"), "text"), "file", "row")
    seen = save(digests(located, digest, with_text=False), "digests")
    groups = save(stream_groups(seen, new_run_dir(docs.sparkSession, "exact-dedup")), "groups")

    hits = digests(located, digest, with_text=True).join(groups.where("group_size > 1").select("digest"), "digest", "left_semi")
    differing = save(hits.groupBy("digest").agg(F.min("content").alias("a"), F.max("content").alias("b"))
                     .where("a != b").select("digest"), "clashes")
    found = seen.join(groups, "digest")
    if not differing.isEmpty():
        clashing = hits.join(differing, "digest", "left_semi")
        told_apart = clashing.groupBy("digest", "content").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("keep"))
        found = found.join(differing, "digest", "left_anti").unionByName(
            clashing.join(told_apart, ["digest", "content"]).drop("content"))
    return found.select("doc_id", "digest", "file", "row", F.col("keep.doc_id").alias("keep_id"), "group_size",
                        ((F.col("keep.file") == F.col("file")) & (F.col("keep.row") == F.col("row"))).alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``find_copies`` doesn't keep."""
    file, row = fresh_name(docs.columns, "_file"), fresh_name(docs.columns, "_row")
    docs = as_files(docs)
    dropped = find_copies(docs).where("not kept").select(F.col("file").alias(file), F.col("row").alias(row))
    return with_row_locator(docs, file, row).join(dropped, [file, row], "left_anti").drop(file, row)
