"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature has one 16-bit symbol for each of ``BANDS * SYMBOLS`` hash functions, and two texts agree in a symbol about as
often as their shingle sets overlap. Signatures are cut into ``BANDS`` chunks. When two differ in fewer than ``2 * BANDS``
symbols, some chunk has one error at most, so both signatures have a key in common if every chunk gives a key for each place
an error may take. All pairs within that distance are found with certainty; of pairs at the
similarity threshold that lie further apart, about 1 in 30,000 is missed.

Keys only propose pairs. Every link is confirmed on the full shingle sets.

Groups of thousands of copies don't become pairs of all with all. Texts with equal shingle sets count as one node. Each node is
first compared with the first node of each of its keys. Only nodes that this leaves in different components, though they
share a key, are then compared with each other: inside tasks, block by block, which give back no more links than it takes to
join the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.frames import fresh_name, save, text_bytes
from pitwall.llm.shingles import is_similar, mix, shingle_set
from pitwall.operators.graph import connected_components

BANDS, SYMBOLS = 12, 7
WORDS, PERCENT = 5, 80
BLOCK_NODES, BLOCK_SHINGLES = 1024, 1 << 21
_random = np.random.default_rng(2024)
FACTORS = _random.integers(0, 1 << 63, (BANDS * SYMBOLS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 1 << 63, (BANDS * SYMBOLS, 1), np.uint64)
KEY_FACTORS = _random.integers(0, 1 << 63, (BANDS, SYMBOLS), np.uint64) * np.uint64(2) + np.uint64(1)
KEY_TERMS = _random.integers(0, 1 << 63, (BANDS, SYMBOLS), np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of each hash function over the set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[start:start + 2048] * FACTORS + TERMS).min(axis=1), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype("<u2")


def signature_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature and chunk, one key for each symbol that may differ: the hash of the others. The last seven bits say
    which of the signature's keys it is."""
    terms = signatures.astype(np.uint64).reshape(-1, BANDS, SYMBOLS) * KEY_FACTORS
    keys = terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms + KEY_TERMS
    keys = mix(keys).reshape(len(signatures), -1)
    return (keys & ~np.uint64(127) | np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)


def sign(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (digest of the shingle set, null without shingles) and signature of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in text_bytes(batch.column("text")):
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, signature binary")


def keyed(nodes: DataFrame) -> DataFrame:
    """(key, node) for every key of every node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                keys = signature_keys(np.frombuffer(b"".join(x.as_py() for x in part.column("signature")), "<u2").reshape(len(part), -1))
                node = np.repeat(part.column("node").to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(node)], names=["key", "node"])

    return nodes.select("node", "signature").mapInArrow(run, "key long, node long")


def first_common_place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of two signature tables: the place of the first key that both have."""
    same = (a == b).reshape(len(a), BANDS, SYMBOLS)
    errors = SYMBOLS - same.sum(axis=2)
    band = (errors <= 1).argmax(axis=1)
    rows = np.arange(len(a))
    return band * SYMBOLS + np.where(errors[rows, band] == 1, same[rows, band].argmin(axis=1), 0)


def joining_links(block: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links between nodes of different components in one block, or between the two halves of a pair of blocks. A pair of nodes is
    looked at only under the first key that they have in common, nearest pairs first."""
    signatures = np.frombuffer(b"".join(x.as_py() for x in block["signature"]), "<u2").reshape(len(block), -1)
    sets = [np.frombuffer(x.as_py(), "<u8") for x in block["shingles"]]
    node, component, part = (block[c].to_numpy() for c in ("node", "component", "part"))
    sizes, place = np.array([len(x) for x in sets]), block["key"][0].as_py() & 127
    halves = [np.flatnonzero(part == p) for p in np.unique(part)]
    pairs = []
    for i in halves[0]:
        others = halves[1] if len(halves) > 1 else np.arange(i + 1, len(node))
        others = others[component[others] != component[i]]
        fits = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        others = others[fits]
        distance = (signatures[others] != signatures[i]).sum(axis=1)
        here = first_common_place(signatures[others], np.broadcast_to(signatures[i], (len(others), signatures.shape[1]))) == place
        pairs += zip(distance[here].tolist(), [int(i)] * int(here.sum()), others[here].tolist(), strict=True)
    joined = {c: c for c in component.tolist()}

    def root(c: int) -> int:
        while joined[c] != c:
            joined[c] = c = joined[joined[c]]
        return c

    links = []
    for _, i, j in sorted(pairs):
        a, b = root(int(component[i])), root(int(component[j]))
        if a != b and is_similar(sets[i], sets[j], percent):
            joined[a] = b
            links.append((int(node[i]), int(node[j])))
    return links


def compare_apart(members: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that share a key and lie in different components. ``members``: key, node and component."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t, words).tobytes() for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("signature"), pa.array(found, pa.binary())],
                                             names=["node", "signature", "shingles"])

    def compare(block: pa.Table) -> pa.Table:
        a, b = zip(*links, strict=True) if (links := joining_links(block, percent)) else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    found = save(texts.join(wanted.select("node", "signature"), "node").select("node", "signature", "text")
                 .mapInArrow(sets, "node long, signature binary, shingles binary"), "sets")
    blocks = members.join(wanted.select("node", "size"), "node").groupBy("key").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_NODES), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    return (members.join(blocks, "key").withColumn("part", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("key", "node", "component", "part", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
            .join(found, "node").groupBy("key", "x", "y").applyInArrow(compare, "a long, b long"))


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, None
        for batch in batches:
            found = []
            for a, b in zip(text_bytes(batch.column("text_a")), text_bytes(batch.column("text_b")), strict=True):
                if b != last:
                    last, other = b, shingle_set(b, words)
                found.append(is_similar(shingle_set(a, words), other, percent))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(found, pa.bool_()))

    return save(pairs.join(texts.selectExpr("node as a", "text as text_a"), "a")
                .join(texts.selectExpr("node as b", "text as text_b"), "b")
                .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), "links")


def find_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id that links lead to) and kept (whether that is the row's own) for every row.

    Links join documents whose sets of ``words``-word shingles have at least ``percent`` hundredths of their union in common.
    Null, empty and blank texts have no shingles and no links. Rows that share a doc_id count as one
    document. A row without doc_id is kept, with a null component, and links nothing. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = save(sign(docs, words), "signatures")
    nodes = save(signed.where("doc_id is not null and set_key is not null").groupBy("set_key")
                 .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature")), "nodes")
    keys = keyed(nodes)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).where("n > 1").select("key", "first")
    members = save(keys.join(shared, "key"), "members")
    texts = save(docs.withColumnRenamed("doc_id", "node").join(members.select("node").distinct(), "node", "left_semi"), "texts")

    stars = members.where("node != first").selectExpr("node as a", "first as b").distinct()
    links = confirm(stars, texts, words, percent)
    ids = nodes.select(F.col("node").alias("id"))
    components = save(connected_components(ids, links.selectExpr("a as src", "b as dst")), "components")

    placed = members.join(components.withColumnRenamed("id", "node"), "node").select("key", "node", "component")
    apart = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
    rest = compare_apart(save(placed.join(apart, "key", "left_semi"), "apart"), nodes, texts, words, percent).distinct()
    more = confirm(rest, texts, words, percent)
    if not more.isEmpty():
        components = save(connected_components(ids, links.unionByName(more).selectExpr("a as src", "b as dst")), "components")

    classes = nodes.select("set_key", "node").join(components.withColumnRenamed("id", "node"), "node").select("set_key", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id."""
    dropped = fresh_name(docs.columns, "_dropped")
    copies = find_near_copies(docs, words, percent).where("not kept").select(F.col("doc_id").alias(dropped)).distinct()
    return docs.join(copies, docs["doc_id"] == copies[dropped], "left_anti")
