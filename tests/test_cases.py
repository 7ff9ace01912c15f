"""Hand-built cases for the drop pipeline and the reports.

All rows here are made up for the tests: two seasons, a handful of drivers
and teams, and two drops, the second carrying a late correction."""

import datetime as dt
import os

import pytest

from pitwall.operators.tables import Warehouse
from pitwall.plans import batch, dominance, presentation
from pitwall.plans.layout import (
    CALCULATED_RACE_RESULTS, CONSTRUCTOR_STANDINGS, DRIVER_STANDINGS, RACE_RESULTS,
    processed_specs,
)
from pitwall.sources.archive import FrameArchive
from pitwall.sources.schemas import archive_schema

D1, D2 = "2024-01-07", "2024-01-14"


def _result(rid, race, driver, team, pos, pts, fd, grid=1):
    return (rid, race, driver, team, 1, grid, pos, str(pos) if pos else "R", pos or 20,
            pts, 50, None, None, None, None, None, None, 1, fd)


def _archive(spark):
    circuits = [(1, "c1", "Ring", "Town", "X", 0.0, 0.0, 10, None)]
    races = [(10, 2000, 1, 1, "GP A", dt.date(2000, 3, 1), "14:00:00", None),
             (11, 2000, 2, 1, "GP B", dt.date(2000, 4, 1), "\\N", None),
             (12, 2000, 3, 99, "GP C", dt.date(2000, 5, 1), None, None),
             (20, 2001, 1, 1, "GP A", dt.date(2001, 3, 1), "14:00", None)]
    teams = [(100, "t1", "Red", "X", None), (200, "t2", "Blue", "Y", None)]
    drivers = [(1, "a", 5, "AAA", ("Ann", "Alp"), None, "X", None),
               (2, "b", 6, "BBB", ("Bo", "Bay"), None, "Y", None),
               (3, "c", 7, "CCC", ("Cy", None), None, "Y", None)]
    results = [
        _result(7, 10, 1, 100, 1, 10.0, D1), _result(9, 10, 1, 100, 1, 10.0, D1),
        _result(8, 10, 2, 200, 2, 4.5, D1), _result(12, 10, 3, 200, 3, 4.0, D1),
        _result(13, 11, 1, 200, 1, 10.0, D1), _result(14, 11, 2, 100, 2, 6.0, D1),
        _result(15, 12, 1, 100, 1, 10.0, D1),
        _result(21, 20, 1, 100, 2, 6.0, D1), _result(22, 20, 2, 200, 1, 10.0, D1),
        # The second drop corrects race 10 of the first season: driver 2 wins.
        _result(7, 10, 1, 100, 2, 6.0, D2), _result(8, 10, 2, 200, 1, 10.0, D2),
    ]
    frames = {"circuits": circuits, "races": races, "constructors": teams,
              "drivers": drivers, "results": results}
    return FrameArchive(spark, {k: spark.createDataFrame(v, archive_schema(k))
                                for k, v in frames.items()})


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def loaded(spark, scratch):
    arch = _archive(spark)
    wh = Warehouse(spark, scratch)
    batch.process_batch(arch, wh, "test", D1)
    return arch, wh


def test_lowest_result_id_survives_and_unknown_circuit_is_dropped(spark, loaded):
    arch, wh = loaded
    results = wh.read(processed_specs()["results"])
    assert _rows(results.where("race_id = 10 AND driver_id = 1"), "result_id") == [(7,)]
    rr = wh.read(RACE_RESULTS)
    assert rr.where("race_id = 12").count() == 0
    scored = wh.read(CALCULATED_RACE_RESULTS)
    assert scored.where("race_id = 12").count() == 1


def test_half_points_and_null_names(spark, loaded):
    _, wh = loaded
    ds = wh.read(DRIVER_STANDINGS)
    assert _rows(ds.where("race_year = 2000"), "driver_name", "total_points") == [
        ("Ann Alp", 20.0), ("Bo Bay", 10.5)]
    scored = wh.read(CALCULATED_RACE_RESULTS)
    assert _rows(scored.where("race_id = 10 AND driver_id = 2"), "points", "calculated_points") == [(4, 9)]
    # Driver 3 has a NULL surname, so a NULL name: kept in race_results, absent from standings.
    assert wh.read(RACE_RESULTS).where("driver_name IS NULL").count() == 1


def test_team_change_keeps_one_driver_row(spark, loaded):
    _, wh = loaded
    cs = wh.read(CONSTRUCTOR_STANDINGS).where("race_year = 2000")
    assert _rows(cs, "team", "total_points", "wins") == [("Blue", 18.5, 1), ("Red", 16.0, 1)]
    ds = wh.read(DRIVER_STANDINGS).where("race_year = 2000 AND driver_name = 'Ann Alp'")
    assert ds.count() == 1


def test_scored_history_accumulates(spark, loaded):
    arch, wh = loaded
    batch.process_batch(arch, wh, "test", D2)
    scored = wh.read(CALCULATED_RACE_RESULTS)
    assert _rows(scored.select("race_id").distinct(), "race_id") == [(10,), (11,), (12,), (20,)]


def test_rank_ties_leave_gaps(spark):
    rr = spark.createDataFrame(
        [(2000, n, "X", p, pos) for n, p, pos in
         [("a", 25.0, 1), ("a", 25.0, 1), ("b", 40.0, 1), ("b", 10.0, 2), ("c", 40.0, 1),
          ("c", 10.0, 2), ("d", 40.0, 2)]],
        "race_year INT, driver_name STRING, driver_nationality STRING, points FLOAT, position INT")
    got = _rows(presentation.driver_standings_of(rr), "driver_name", "rank")
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", 4)]


def _scored(spark, rows):
    return spark.createDataFrame(rows, "race_year INT, team_name STRING, driver_name STRING, "
                                       "calculated_points INT")


def test_threshold_and_era_edges(spark):
    rows = [(2005, "T", "forty-nine", 5)] * 49 + [(2005, "T", "fifty", 5)] * 50
    got = _rows(dominance.dominance(_scored(spark, rows), "driver_name", 50), "driver_name")
    assert got == [("fifty",)]
    rows = [(y, "T", "d", 1) for y in (2000, 2001, 2010, 2011)]
    era = dominance.dominance_by_era(spark, _scored(spark, rows), "driver_name", [(2001, 2010)], 1)
    assert _rows(era, "total_races") == [(2,)]


def test_ties_at_k_keep_every_tied_team(spark):
    rows = []
    for i, score in enumerate([10, 9, 8, 7, 6, 6, 1]):
        rows += [(2001, f"team{i}", "d", score)] * 3
    top = dominance.top_by_year(_scored(spark, rows), "team_name", 1, 5, "team_rank")
    assert top.count() == 6


def test_conflicting_rows_in_a_drop_fail_without_writing(spark, scratch):
    from pitwall.plans import ingest
    stops = [(10, 1, "1", 5, "14:00:00", "22.1", 22100, D1),
             (10, 1, "1", 5, "14:00:00", "22.1", 22100, D1),   # an identical copy: fine
             (10, 2, "1", 7, "14:01:00", "23.0", 23000, D1)]
    arch = FrameArchive(spark, {"pit_stops": spark.createDataFrame(stops, archive_schema("pit_stops"))})
    wh = Warehouse(spark, scratch)
    ingest.catch_up_facts(arch, wh, "pit_stops", "test", [D1], report=False)
    spec = processed_specs()["pit_stops"]
    assert wh.read(spec).count() == 2
    # Made-up second drop: two different rows for one key.
    bad = stops + [(10, 3, "1", 9, "14:02:00", "21.0", 21000, D2),
                   (10, 3, "1", 9, "14:02:00", "29.0", 29000, D2)]
    arch = FrameArchive(spark, {"pit_stops": spark.createDataFrame(bad, archive_schema("pit_stops"))})
    with pytest.raises(Exception, match="different rows share key"):
        ingest.catch_up_facts(arch, wh, "pit_stops", "test", [D2], report=False)
    assert sorted(r.driver_id for r in wh.read(spec).collect()) == [1, 2]


def _with_raceless_result(spark):
    arch = _archive(spark)
    # A made-up result with no race id joins the first drop.
    bad = spark.createDataFrame([_result(99, None, 1, 100, 5, 2.0, D1)], archive_schema("results"))
    return FrameArchive(spark, {**arch.frames, "results": arch.frames["results"].unionByName(bad)})


def test_validated_batch_quarantines_bad_rows_and_loads_the_rest(spark, scratch):
    from pitwall.plans.layout import QUARANTINE
    wh = Warehouse(spark, scratch)
    counts = dict(batch.process_batch(_with_raceless_result(spark), wh, "test", D1, validate=True))
    assert counts["results"] == 8
    q = wh.read(QUARANTINE).collect()
    assert [(r.resultId, r.reason) for r in q] == [(99, "missing_key")]
    # The drop comes again, repaired: nothing of it stays in quarantine.
    batch.process_batch(_archive(spark), wh, "test", D1, validate=True)
    assert wh.read(QUARANTINE).count() == 0


def test_results_without_a_race_are_set_aside_and_the_rest_loads(spark, scratch):
    from pitwall.plans.layout import RESULTS_WITHOUT_RACE
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        assert dict(batch.process_batch(_with_raceless_result(spark), wh, "test", D1))["results"] == 8
        aside = wh.read(RESULTS_WITHOUT_RACE).collect()
        assert [(r.resultId, r.raceId, r.points, r.file_date) for r in aside] == [(99, None, 2.0, D1)]
    batch.process_batch(_archive(spark), wh, "test", D2)
    assert wh.read(RESULTS_WITHOUT_RACE).count() == 1
    batch.process_batch(_archive(spark), wh, "test", D1)
    assert wh.read(RESULTS_WITHOUT_RACE).count() == 0
