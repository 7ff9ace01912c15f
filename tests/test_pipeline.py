"""End-to-end laws of the drop pipeline, and queries against reference SQL."""

import math

import duckdb
import pytest
from pitwall.operators.tables import Warehouse
from pitwall.plans import batch, dominance
from pitwall.plans.layout import PRESENTATION, processed_specs
from pitwall.sources.archive import RawArchive

AUDIT = {"ingestion_date", "created_date", "updated_date"}
TABLES = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
          "qualifying"]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _norm(rows):
    out = [tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r)
           for r in rows]
    return sorted(out, key=_key)


def _content(wh, spec):
    cols = [c for c in spec.columns if c not in AUDIT]
    return _norm(tuple(r) for r in wh.read(spec).select(*cols).collect())


def test_drop_by_drop_equals_one_pass(spark, data_dir, scratch):
    """Processing drops one at a time leaves the same tables as one catch-up."""
    arch = RawArchive(spark, f"{data_dir}/sf0.001")
    drops = arch.list_drop_dates()[:4]
    seq = Warehouse(spark, f"{scratch}/seq")
    for d in drops:
        batch.process_batch(arch, seq, "archive", d)
    one = Warehouse(spark, f"{scratch}/one")
    batch.catch_up(arch, one, "archive", drops)
    specs = {**processed_specs(), **PRESENTATION}
    for name in batch.TABLE_ORDER:
        assert _content(seq, specs[name]) == _content(one, specs[name]), name
    # Replaying a drop changes only audit times.
    batch.process_batch(arch, seq, "archive", drops[-1])
    for name in batch.TABLE_ORDER:
        assert _content(seq, specs[name]) == _content(one, specs[name]), name


def test_missing_drop_changes_nothing(spark, data_dir, scratch):
    arch = RawArchive(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, scratch)
    assert batch.ingest_if_present(arch, wh, "archive", "1999-01-01") == ("1999-01-01", "skipped", 0)
    assert all(n == 0 for _, n in batch.table_counts(wh))


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark, data_dir, scratch):
    arch = RawArchive(spark, f"{data_dir}/sf0.001")
    drops = arch.list_drop_dates()[:4]
    wh = Warehouse(spark, f"{scratch}/stopped")
    for d in drops[:2]:
        batch.process_batch(arch, wh, "archive", d)
        batch.record_completed(wh, d)
    # The run stopped after loading the third drop, before its presentation steps.
    from pitwall.plans import ingest
    ingest.ingest_batch(arch, wh, "archive", drops[2], report=False)
    statuses = batch.resume_after_stop(arch, wh, "archive", drops[-1])
    assert statuses == [(drops[0], "done_before"), (drops[1], "done_before"),
                        (drops[2], "processed"), (drops[3], "processed")]
    whole = Warehouse(spark, f"{scratch}/whole")
    batch.catch_up(arch, whole, "archive", drops)
    specs = {**processed_specs(), **PRESENTATION}
    for name in batch.TABLE_ORDER:
        assert _content(wh, specs[name]) == _content(whole, specs[name]), name
    assert batch.resume_after_stop(arch, wh, "archive", drops[-1]) == [
        (d, "done_before") for d in drops]


def _without(df, *cols):
    return _norm(tuple(r) for r in df.drop(*cols).collect())


def test_elo_in_smaller_steps_equals_whole_seasons(spark, data_dir):
    from pitwall.plans import ratings
    from pitwall.sources.archive import RawArchive as Archive
    arch = Archive(spark, f"{data_dir}/sf0.001")
    whole = ratings.driver_elo_ratings(spark, arch.table("results"), arch.table("races"))
    steps = ratings.driver_elo_ratings(spark, arch.table("results"), arch.table("races"),
                                       races_per_step=2)
    a = {r.driverId: (round(r.rating, 9), r.races) for r in whole.collect()}
    b = {r.driverId: (round(r.rating, 9), r.races) for r in steps.collect()}
    assert a == b
