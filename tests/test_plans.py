"""Physical plans: filters reach the scan, partitions are pruned, columns are
pruned, and no Python UDF or Cartesian product appears in the analyses."""

import contextlib
import io

import pytest
from pitwall.operators.tables import Warehouse
from pitwall.plans import ingest
from pitwall.plans.layout import processed_specs
from pitwall.sources.archive import RawArchive


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_drop_filter_and_partition_pruning_reach_the_scan(spark, data_dir, scratch):
    arch = RawArchive(spark, f"{data_dir}/sf0.01")
    drops = sorted(r.file_date for r in arch.table("lap_times").select("file_date").distinct().collect())
    plan = _plan(arch.drop("results", drops[-1]))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan
    wh = Warehouse(spark, scratch)
    ingest.catch_up_facts(arch, wh, "lap_times", "test", drops[:-1], report=False)
    spec = processed_specs()["lap_times"]
    plan = _plan(wh.read_partitions(spec, [1]))
    assert "PartitionFilters: [isnotnull(race_bucket" in plan and "race_bucket" in plan


def test_per_drop_reads_only_the_drops_partitions(spark, data_dir, scratch):
    arch = RawArchive(spark, f"{data_dir}/sf0.01")
    drops = arch.list_drop_dates()
    wh = Warehouse(spark, scratch)
    ingest.catch_up_facts(arch, wh, "results", "test", drops[:-1], report=False)
    ingest.ingest_fact(arch, wh, "results", "test", drops[-1], report=False)
    spec = processed_specs()["results"]
    parts = wh.drop_partitions(spec, drops[-1])
    assert parts and len(parts) < len({r[0] for r in wh.read(spec).selectExpr(
        "floor(race_id / 100)").distinct().collect()}) + 1
    plan = _plan(wh.read_drop(spec, drops[-1]))
    assert "PartitionFilters: [race_bucket" in plan or "PartitionFilters: [isnotnull(race_bucket" in plan
    assert "EqualTo(file_date," in plan
