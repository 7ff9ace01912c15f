"""Typed readers of raw file layouts and the scalar column expressions."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from pitwall.functions.columns import display_name, position_score, start_timestamp
from pitwall.sources.files import DropFolders
from pitwall.sources.schemas import columns


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_placeholder_text_and_quoted_number(spark, scratch):
    # Made-up result rows: one uses the placeholder in an int field, one
    # quotes its points.
    rows = [{"resultId": 1, "raceId": 5, "driverId": "\\N", "points": "21.5", "time": "\\N"},
            {"resultId": 2, "raceId": 5, "driverId": 3, "points": 21.5, "time": "+1.2"}]
    _write(f"{scratch}/2024-01-07/results.json", "\n".join(json.dumps(r) for r in rows))
    df = DropFolders(spark, scratch).drop("results", "2024-01-07").orderBy("resultId").collect()
    assert len(df) == 2
    assert df[0].driverId is None and df[0].time == "\\N" and df[0].points is None
    assert df[1].points == 21.5 and df[1].file_date == "2024-01-07"


def test_headerless_parts_and_json_arrays(spark, scratch):
    _write(f"{scratch}/2024-01-07/lap_times/a.csv", "1,2,1,1,1:30.000,90000\n1,2,2,1,1:31.000,91000\n")
    _write(f"{scratch}/2024-01-07/lap_times/b.csv", "1,3,1,2,1:32.000,92000\n1,3,2,2,1:33.000,93000\n")
    stops = [{"raceId": 1, "driverId": 2, "stop": "1", "lap": 10, "time": "14:00:00",
              "duration": "22.1", "milliseconds": 22100},
             {"raceId": 1, "driverId": 3, "stop": "1", "lap": 12, "time": "14:02:00",
              "duration": "1:02.100", "milliseconds": 62100}]
    _write(f"{scratch}/2024-01-07/pit_stops.json", json.dumps(stops, indent=2))
    src = DropFolders(spark, scratch)
    assert src.drop("lap_times", "2024-01-07").count() == 4
    assert src.drop("pit_stops", "2024-01-07").count() == 2
    assert src.has_drop("2024-01-07") and not src.has_drop("2024-01-14")


def test_race_start_timestamp(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 1, 2), "14:00:00"), (dt.date(2000, 1, 2), None),
         (dt.date(2000, 1, 2), "\\N"), (dt.date(2000, 1, 2), "14:00"),
         (dt.date(2000, 1, 2), "25:00:00"), (dt.date(2000, 1, 2), " 14:00:00"),
         (dt.date(2000, 1, 2), "2pm")], columns("d DATE, t STRING"))
    got = [r[0] for r in df.select(start_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got[0] == dt.datetime(2000, 1, 2, 14, 0)
    assert got[1:] == [None] * 6


def test_display_name_keeps_nulls_and_text(spark):
    df = spark.createDataFrame([((" Ann ", "Lee"),), (("Bo", None),)],
                               "n struct<forename:string,surname:string>")
    got = [r[0] for r in df.select(display_name(F.col("n"))).collect()]
    assert got == [" Ann  Lee", None]


def test_position_score_boundaries(spark):
    df = spark.createDataFrame([(1,), (10,)], "p INT")
    assert [r[0] for r in df.select(position_score(F.col("p"))).collect()] == [10, 1]


def test_duration_text_to_milliseconds(spark):
    from pitwall.functions.columns import duration_ms
    df = spark.createDataFrame([("1:26.782",), ("22.5",), ("\\N",), ("",), (None,), (" 22.507",),
                                ("12:03.1",)], "t STRING")
    got = [r[0] for r in df.select(duration_ms(F.col("t"))).collect()]
    assert got == [86782, 22500, None, None, None, None, 723100]
