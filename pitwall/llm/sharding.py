"""Shards of equal size whose documents lie close together in their metadata.

A k-d tree over metadata: each node is split along its widest dimension, at the point that divides
its bytes in proportion to the shards on either side, until every leaf is one shard. Documents that
share a value, such as a source with a third of all rows, are told apart by a hash, so no value is too
large to be split.

Split points are exact. They are found for all nodes of a level together, by counting bytes in bins
and then looking into the one bin that holds the split point. The driver sees a bounded table of
bins, whatever the number of documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.frames import save

BINS = 1024
SLOT_ROWS = 2000
STEPS = (1 << 31) - 1  # of a dimension's range
ROW_BYTES = 16  # counted for each row besides its text


@dataclass
class Node:
    """Part of the documents that fills ``shards`` shards from ``first`` on."""
    first: int
    shards: int
    dimension: int = 0
    split: int = 0
    children: tuple[Node, Node] | None = None

    def shard(self) -> Column:
        """First shard of the leaf or unsplit node that a row belongs to."""
        if not self.children:
            return F.lit(self.first)
        low, high = self.children
        return F.when(F.col("place")[self.dimension] <= self.split, low.shard()).otherwise(high.shard())


def places(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """``place``: for each dimension a 63-bit number, in the order of its values and then of a hash."""
    names = [f"d{i}" for i in range(len(dimensions))]
    values = [F.crc32(F.col(d).cast("binary")).cast("double") if isinstance(docs.schema[d].dataType, T.StringType)
              else F.col(d).cast("double") for d in dimensions]
    facts = save(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
                             F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                             *[F.when(~F.isnan(v), v).alias(n) for n, v in zip(names, values, strict=True)]), "facts")
    ranges = facts.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    tie = F.xxhash64("doc_id", "text_crc32").bitwiseAND(0xFFFFFFFF)
    keys = []
    for n in names:
        low, high = ranges[f"min_{n}"] or 0.0, ranges[f"max_{n}"] or 0.0
        step = F.floor((F.col(n) - low) / ((high - low) or 1.0) * STEPS)
        keys.append(F.coalesce(step, F.lit(0)).cast("long") * (1 << 32) + tie)
    return facts.select("doc_id", (F.col("bytes") + ROW_BYTES).alias("size"), "text_crc32", F.array(*keys).alias("place"))


def grow_tree(rows: DataFrame, shards: int) -> Node:
    """Split level by level until each leaf is one shard."""
    root, n = Node(0, shards), len(rows.first()["place"])
    level = [root]
    while level := [x for x in level if x.shards > 1]:
        placed = rows.withColumn("node", root.shard())
        sums = placed.groupBy("node").agg(F.sum("size").alias("size"), *[
            f(F.col("place")[i]).alias(f"{f.__name__}{i}") for i in range(n) for f in (F.min, F.max)]).collect()
        found = {r["node"]: r for r in sums}
        searches = {}
        for node in level:
            if r := found.get(node.first):
                node.dimension = max(range(n), key=lambda i: (r[f"max{i}"] - r[f"min{i}"]) >> 32)
                low, high = r[f"min{node.dimension}"], r[f"max{node.dimension}"]
                searches[node.first] = [node, low, high, r["size"] * (node.shards // 2) / node.shards]
        find_splits(placed, searches)
        for node in level:
            half = node.shards // 2
            node.children = Node(node.first, half), Node(node.first + half, node.shards - half)
        level = [child for node in level for child in node.children]
    return root


def find_splits(placed: DataFrame, searches: dict[int, list]) -> None:
    """Set the split point of each node in ``searches``: first shard -> [node, lowest place, highest
    place, bytes that belong below the split]."""
    spark = placed.sparkSession
    while searches:
        bins = {k: -(-(high - low + 1) // BINS) for k, (_, low, high, _) in searches.items()}
        asked = spark.createDataFrame([(k, node.dimension, low, high, bins[k]) for k, (node, low, high, _) in searches.items()],
                                      "node int, dimension int, low long, high long, width long")
        place = F.col("place")[F.col("dimension")]
        counts = (placed.join(F.broadcast(asked), "node").where(place.between(F.col("low"), F.col("high")))
                  .groupBy("node", F.floor((place - F.col("low")).cast("decimal(20,0)") / F.col("width")).cast("int").alias("bin"))
                  .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect())
        by_node: dict[int, list] = {}
        for r in sorted(counts, key=lambda r: (r["node"], r["bin"])):
            by_node.setdefault(r["node"], []).append(r)
        for k, rows in by_node.items():
            node, low, high, wanted = searches[k]
            for r in rows:
                if r["size"] >= wanted:
                    break
                wanted -= r["size"]
            start = low + r["bin"] * bins[k]
            if r["rows"] == 1 or bins[k] == 1:  # the split point is one row or some that can't be told apart
                node.split = start + bins[k] - 1 if wanted > r["size"] / 2 else start - 1
                del searches[k]
            else:
                searches[k] = [node, start, min(high, start + bins[k] - 1), wanted]


def with_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0 on. A shard is numbered in chunks, by many tasks."""
    chunks = math.ceil(rows.count() / shards / SLOT_ROWS) or 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    before = (rows.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
              .selectExpr("shard", "chunk", """coalesce(sum(n) over (partition by shard order by chunk
                  rows between unbounded preceding and 1 preceding), 0) as before"""))
    numbered = rows.selectExpr("*", """row_number() over (partition by shard, chunk
        order by doc_id, text_crc32, size) - 1 as place_in_chunk""")
    return (numbered.join(before, ["shard", "chunk"])
            .withColumn("slot", F.col("before") + F.col("place_in_chunk"))
            .drop("chunk", "before", "place_in_chunk"))


def shard_documents(docs: DataFrame, dimensions: list[str], shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (gapless in each shard) of every row.

    Give the number of shards, or their target size in bytes. Size is the text's UTF-8 length plus 16; null texts count as
    empty. Null metadata goes with the lowest values. Rows that repeat get a slot each. An empty table gives an
    empty result. Columns that are neither dimensions, ``doc_id`` nor ``text`` are ignored."""
    rows = places(docs, dimensions)
    total = rows.agg(F.sum("size")).first()[0]
    if shards is None:
        shards = max(1, round((total or 0) / target_bytes))
    tree = grow_tree(rows, shards) if total else Node(0, shards)
    return with_slots(rows.withColumn("shard", tree.shard()).drop("place"), shards)
