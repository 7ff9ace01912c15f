"""Lap profiles from stored summaries against exact figures, and hand-made rows for subtotals and missing values."""

from collections import defaultdict
from math import ceil

from pitwall.operators.tables import Warehouse
from pitwall.plans import dashboards
from pitwall.sources.archive import RawArchive
from pitwall.sources.schemas import DATASETS, archive_schema


def test_profiles_stay_within_their_errors_however_laps_arrive(spark, data_dir, scratch):
    arch, wh = RawArchive(spark, f"{data_dir}/sf0.01"), Warehouse(spark, scratch)
    laps, races = arch.table("lap_times"), arch.table("races")
    drops = sorted(r.file_date for r in laps.select("file_date").distinct().collect())
    dashboards.summarise_laps(wh, laps.where(laps.file_date.isin(drops[:-2])), races)
    for drop in [*drops[-2:], drops[-1]]:  # the last one comes twice
        dashboards.summarise_laps(wh, laps.where(laps.file_date == drop), races)
    exact = defaultdict(dict)
    circuit = {r.raceId: r.circuitId for r in races.collect()}
    for r in laps.dropna(subset=["driverId", "lap", "milliseconds"]).collect():
        if r.raceId in circuit:
            exact[circuit[r.raceId]][r.file_date, r.raceId, r.driverId, r.lap] = r.milliseconds
    got = {r.circuitId: r for r in dashboards.circuit_lap_profiles(wh).collect()}
    assert set(got) == set(exact)
    for key, own in exact.items():
        r, times, drivers = got[key], sorted(own.values()), len({k[2] for k in own})
        assert r.laps == len(times) and abs(r.drivers_estimate - drivers) <= max(1, 0.05 * drivers)
        for share, value in ((0.1, r.p10_ms), (0.5, r.median_ms), (0.9, r.p90_ms)):
            slack, rank = max(1, 0.01 * len(times)), ceil(share * len(times))
            assert times[max(0, int(rank - slack) - 1)] <= value <= times[min(len(times), ceil(rank + slack)) - 1]


def test_subtotals_keep_an_unknown_nationality_apart(spark):
    results = spark.createDataFrame([(1, 10, d, 5, d, p, "2024-01-07") for d, p in ((1, 25.0), (2, 18.0), (3, None))],
                                    "resultId long, raceId long, driverId long, constructorId long, position int, points float, file_date string")
    races = spark.createDataFrame([(10, 2024)], "raceId long, year int")
    drivers = spark.createDataFrame([(1, "Finnish"), (2, None)], "driverId long, nationality string")
    got = {(r.by_year, r.by_team, r.by_nationality, r.nationality): (r.entries, r.drivers, r.wins, r.points)
           for r in dashboards.points_subtotals(results, races, drivers).collect()}
    assert len(got) == 12
    assert got[False, False, False, None] == (3, 3, 1, 43.0)
    assert got[False, False, True, None] == (2, 2, 0, 18.0) and got[False, False, True, "Finnish"] == (1, 1, 1, 25.0)


def test_missing_values_of_an_empty_snapshot_and_a_nameless_driver(spark):
    tables = {t: spark.createDataFrame([], archive_schema(t)) for t in DATASETS}
    driver = (1, " \\N ", None, "", None, None, "  ", "x")
    tables["drivers"] = spark.createDataFrame([driver], archive_schema("drivers"))
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.placeholders) for r in dashboards.missing_values(tables).collect()}
    assert got["circuits", "alt"] == (0, 0, 0) and not any(t == "results" for t, _ in got)
    assert got["drivers", "name.forename"] == (1, 1, 0) and got["drivers", "driverRef"] == (1, 0, 1) == got["drivers", "nationality"]
