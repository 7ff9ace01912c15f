"""Merges, partition replacement and key checks on partitioned Parquet."""

import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators.tables import MergeKeyError, TableSpec, Warehouse
from pitwall.sources.schemas import columns

SPEC = TableSpec("t", "z", columns("k BIGINT, part INT, v STRING"), keys=("k",),
                 partition_by="part")


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _rows(wh, spec=SPEC):
    return sorted((tuple(r) for r in wh.read(spec).collect()), key=_key)


def test_upsert_keeps_replaces_inserts_and_replays(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert(SPEC, spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], SPEC.schema))
    src = spark.createDataFrame([(2, 1, "B"), (3, 1, "c")], SPEC.schema)
    wh.upsert(SPEC, src)
    assert _rows(wh) == [(1, 1, "a"), (2, 1, "B"), (3, 1, "c")]
    wh.upsert(SPEC, src)
    assert _rows(wh) == [(1, 1, "a"), (2, 1, "B"), (3, 1, "c")]


def test_bad_merge_keys_fail_before_writing(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert(SPEC, spark.createDataFrame([(1, 1, "a")], SPEC.schema))
    with pytest.raises(MergeKeyError):
        wh.upsert(SPEC, spark.createDataFrame([(5, 1, "x"), (5, 1, "y")], SPEC.schema))
    with pytest.raises(MergeKeyError):
        wh.upsert(SPEC, spark.createDataFrame([(None, 1, "x")], SPEC.schema))
    assert _rows(wh) == [(1, 1, "a")]


def test_untouched_partitions_keep_their_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert(SPEC, spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], SPEC.schema))
    p1 = os.path.join(wh.path("z", "t"), "part=1")
    before = {f: os.stat(os.path.join(p1, f)).st_mtime_ns for f in os.listdir(p1)}
    wh.upsert(SPEC, spark.createDataFrame([(2, 2, "B")], SPEC.schema))
    after = {f: os.stat(os.path.join(p1, f)).st_mtime_ns for f in os.listdir(p1)}
    assert before == after
    assert _rows(wh) == [(1, 1, "a"), (2, 2, "B")]


def test_replace_partitions_only_touches_input_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace_partitions(SPEC, spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], SPEC.schema))
    wh.replace_partitions(SPEC, spark.createDataFrame([(3, 2, "c"), (3, 2, "c")], SPEC.schema))
    assert _rows(wh) == [(1, 1, "a"), (3, 2, "c"), (3, 2, "c")]


def test_overwrite_drops_absent_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(SPEC, spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], SPEC.schema))
    wh.overwrite(SPEC, spark.createDataFrame([(3, 2, "c")], SPEC.schema))
    assert _rows(wh) == [(3, 2, "c")]


def test_selective_merge_updates_measures_only(spark, scratch):
    spec = TableSpec("s", "z", columns("k BIGINT, team STRING, pos INT, pts INT, created INT, "
                                       "updated INT"), keys=("k",))
    wh = Warehouse(spark, scratch)
    insert = {"created": F.lit(1), "updated": F.lit(None).cast("int")}
    wh.merge_selected(spec, spark.createDataFrame([(1, "A", 3, 5)], "k BIGINT, team STRING, pos INT, pts INT"),
                      ["pos", "pts"], insert, {"updated": F.lit(2)})
    wh.merge_selected(spec, spark.createDataFrame([(1, "B", 2, None)], "k BIGINT, team STRING, pos INT, pts INT"),
                      ["pos", "pts"], insert, {"updated": F.lit(2)})
    assert _rows(wh, spec) == [(1, "A", 2, None, 1, 2)]


def test_duplicates_allowed_only_for_new_keys(spark, scratch):
    spec = TableSpec("rr", "z", columns("k BIGINT, name STRING, v INT"), keys=("k", "name"))
    wh = Warehouse(spark, scratch)
    wh.upsert(spec, spark.createDataFrame([(1, "x", 1), (1, "x", 2), (1, None, 3)], spec.schema),
              duplicates="fail_if_existing")
    wh.upsert(spec, spark.createDataFrame([(1, "x", 9), (1, None, 4)], spec.schema),
              duplicates="fail_if_existing")
    assert _rows(wh, spec) == sorted([(1, "x", 9), (1, "x", 9), (1, None, 3), (1, None, 4)],
                                     key=_key)
    with pytest.raises(MergeKeyError):
        wh.upsert(spec, spark.createDataFrame([(1, "x", 5), (1, "x", 6)], spec.schema),
                  duplicates="fail_if_existing")


def test_a_drop_processed_again_replaces_its_own_rows(spark, scratch):
    spec = TableSpec("rr", "z", columns("k BIGINT, name STRING, v INT, file_date STRING"), keys=("k", "name"))
    wh = Warehouse(spark, scratch)
    first = [(1, "x", 1, "d1"), (1, "x", 2, "d1"), (1, None, 3, "d1"), (2, "y", 4, "d1")]
    second = [(2, "y", 5, "d2"), (3, "z", 6, "d2"), (3, "z", 7, "d2"), (3, None, 8, "d2")]
    for rows, day in ((first, "d1"), (first, "d1"), (second, "d2"), (second, "d2")):
        wh.upsert(spec, spark.createDataFrame(rows, spec.schema), duplicates="fail_if_existing", drop_date=day)
    assert _rows(wh, spec) == sorted([*first[:3], *second], key=_key)
    with pytest.raises(MergeKeyError):
        wh.upsert(spec, spark.createDataFrame([(1, "x", 8, "d2"), (1, "x", 9, "d2")], spec.schema),
                  duplicates="fail_if_existing", drop_date="d2")
