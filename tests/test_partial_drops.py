"""Drops that lack datasets, reports that are published again, and stints, on hand-made rows."""

import json
import os

from pitwall.operators.tables import Warehouse
from pitwall.plans import dominance, entries, ingest
from pitwall.plans.layout import processed_specs
from pitwall.sources.archive import FrameArchive
from pitwall.sources.files import DropFolders
from pitwall.sources.schemas import FACTS, archive_schema

D1, D2, D3 = "2024-01-07", "2024-01-14", "2024-01-21"


def frame(spark, dataset, rows):
    """Rows given as dicts, with null for what they leave out."""
    schema = archive_schema(dataset)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_missing_datasets_are_reported_and_the_rest_equals_loading_one_by_one(spark, scratch):
    result = lambda n, race, driver, drop: {"resultId": n, "raceId": race, "driverId": driver, "file_date": drop}
    lap = lambda race, n, drop: {"raceId": race, "driverId": 1, "lap": n, "file_date": drop}
    archive = FrameArchive(spark, {
        "results": frame(spark, "results", [result(1, 5, 1, D1), result(1, 5, 1, D1), result(2, 5, 2, D1), result(3, 5, 2, D1), result(9, None, 4, D1),
                                            result(1, 5, 1, D3), result(7, 6, 1, D3)]),
        "lap_times": frame(spark, "lap_times", [lap(5, 1, D2), lap(5, 2, D2), lap(5, 2, D3)])})
    wh, slow = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    got = {(r.file_date, r.dataset): (r.status, r.rows_read, r.rows_in_table) for r in ingest.load_partial_drops(archive, wh, "test", [D1, D2, D3]).collect()}
    expected = {}
    for drop in (D1, D2, D3):
        for dataset in FACTS:
            read, held = ingest.ingest_fact(archive, slow, dataset, "test", drop)
            expected[drop, dataset] = "loaded" if read else "missing", read, held
    assert got == expected and got[D2, "results"] == ("missing", 0, 2) and got[D3, "lap_times"] == ("loaded", 1, 2)
    specs = processed_specs()
    assert not wh.exists(specs["pit_stops"]) and not wh.exists(specs["qualifying"])


def test_a_drop_folder_without_pit_stops_loads(spark, scratch):
    for drop, rows in ((D1, [{"resultId": 1, "raceId": 5, "driverId": 1}]), (D2, [{"resultId": 2, "raceId": 6, "driverId": 1}])):
        os.makedirs(f"{scratch}/raw/{drop}")
        with open(f"{scratch}/raw/{drop}/results.json", "w") as f:
            f.writelines(json.dumps(r) + "\n" for r in rows)
    files, wh = DropFolders(spark, f"{scratch}/raw"), Warehouse(spark, f"{scratch}/wh")
    report = ingest.load_partial_drops(files, wh, "test", files.list_drop_dates()).collect()
    assert {(r.file_date, r.dataset) for r in report if r.status == "loaded"} == {(D1, "results"), (D2, "results")}
    assert wh.count(processed_specs()["results"]) == 2
    counts = {name: (read, held) for name, read, held in ingest.ingest_batch(files, Warehouse(spark, f"{scratch}/one"), "test", D1)}
    assert counts["results"] == (1, 1) and counts["pit_stops"] == (0, 0) == counts["circuits"]


def test_stops_end_stints_even_on_untimed_laps(spark):
    laps = frame(spark, "lap_times", [{"raceId": 1, "driverId": 1, "lap": n, "milliseconds": 100 + n, "file_date": D1} for n in (1, 2, 3, 5, 6)])
    stops = frame(spark, "pit_stops", [{"raceId": 1, "driverId": 1, "stop": s, "lap": n, "file_date": D1} for s, n in (("1", 2), ("2", 2), ("3", 4), ("4", None))])
    got = sorted(tuple(r)[2:] for r in entries.stint_pace(laps, stops).collect())
    assert got == [(1, 1, 2, 2, 101, 101.0), (2, 3, 3, 1, 103, 103.0), (3, 5, 6, 2, 105, 105.5)]
