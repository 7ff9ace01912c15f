"""Streams that wait for time to pass: weekly totals that close, races that become final, and two feeds that meet.

Time is that of the deliveries and races, never the clock of the machine, so a stream that reads an old archive gives the same
results as one that ran all along. Each query writes what a micro-batch changed into a folder of that batch's number. A batch that
runs again after a stop replaces its own folder, and readers take each key's latest version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.operators.tables import Warehouse, path_exists
from pitwall.operators.versions import keep_max_by
from pitwall.sources.feed import feed_stream
from pitwall.streaming.jobs import start

DAY_MS = 86_400_000


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that keeps each batch's rows in a folder of their own."""
    return lambda batch, number: batch.write.mode("overwrite").parquet(f"{path}/batch={number}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that batches have written so far, with the number of their ``batch``."""
    schema = f"{schema}, batch long"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def drop_time() -> Column:
    return F.to_timestamp("file_date", "yyyy-MM-dd")


# -- weekly totals -----------------------------------------------------------------------------

WEEK_PARTS = 64  # a week's state is kept in so many parts, so that none grows large
WEEKLY = "week_start date, part long, seen array<struct<resultId: long, file_date: string, raceId: long, points: double>>"
LATE_ROWS = "week_start date, resultId long, file_date string"


def dated_results(results: DataFrame, races: DataFrame) -> DataFrame:
    return (results.join(races.where(F.col("date").isNotNull()).select("raceId", "date"), "raceId")
            .select("resultId", "raceId", "file_date", F.col("points").cast("double").alias("points"), "date"))


def start_weekly_summary(races: DataFrame, landing_root: str, wh: Warehouse, checkpoint: str, delay: int = 7) -> list:
    """Follow results by the week of their race, Monday to Sunday. A week closes once an earlier drop holds a race of more than
    ``delay`` days after its Sunday: its state is forgotten, and rows that still come go to a table of late rows."""
    spark = races.sparkSession
    rows = dated_results(feed_stream(spark, "results", landing_root), races)
    timed = rows.withColumn("race_time", F.col("date").cast("timestamp")).withWatermark("race_time", f"{delay} days")
    week = F.window("race_time", "7 days", "7 days", "4 days")  # weeks count from a Monday, four days after the epoch
    weekly = (timed.groupBy(week, F.pmod("resultId", F.lit(WEEK_PARTS)).alias("part"))
              .agg(F.collect_set(F.struct("resultId", "file_date", "raceId", "points")).alias("seen"))
              .select(F.to_date("window.start").alias("week_start"), "part", "seen"))
    late, newest = wh.path("live", "late_rows"), wh.path("live", "newest_race")

    def set_late_aside(batch: DataFrame, number: int) -> None:
        batch_writer(newest)(batch.agg(F.max("date").alias("date")), number)
        before = read_batches(spark, newest, "date date").where(F.col("batch") < number).agg(F.max("date").alias("newest"))
        monday = F.to_date(F.date_trunc("week", "date"))
        closed = F.date_add(monday, 6 + delay) < F.col("newest")
        # The newest race so far is a single row.
        found = batch.join(F.broadcast(before)).where(closed).select(monday.alias("week_start"), "resultId", "file_date").distinct()
        batch_writer(late)(found, number)

    return [start(weekly, "update", batch_writer(wh.path("live", "weekly")), f"{checkpoint}/weekly"),
            start(rows, "append", set_late_aside, f"{checkpoint}/late")]


def weekly_summary(wh: Warehouse) -> DataFrame:
    """Races, results and points of each week, each result as it first came, and the number of late rows."""
    parts = keep_max_by(read_batches(wh.spark, wh.path("live", "weekly"), WEEKLY), ["week_start", "part"], F.col("batch"))
    first = (parts.select("week_start", F.explode("seen").alias("_s")).groupBy("week_start", "_s.resultId")
             .agg(F.min(F.struct("_s.file_date", "_s.raceId", "_s.points")).alias("_r")))
    totals = first.groupBy("week_start").agg(F.count_distinct("_r.raceId").alias("races"), F.count(F.lit(1)).alias("results"),
                                             F.coalesce(F.sum("_r.points"), F.lit(0.0)).alias("points"))
    late = (read_batches(wh.spark, wh.path("live", "late_rows"), LATE_ROWS).select("week_start", "resultId", "file_date").distinct()
            .groupBy("week_start").agg(F.count(F.lit(1)).alias("late_rows")))
    return totals.join(late, "week_start", "full_outer").select(
        "week_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("races", "results")], F.coalesce("points", F.lit(0.0)).alias("points"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"))


# -- pit stops and their laps --------------------------------------------------------------------

# Pairs are complete with the batch that brings their second row, so rows are forgotten along with the next drop and not in a batch
# of their own. The four tables of the join's state share one store in each part.
MATCHING = {"spark.sql.streaming.noDataMicroBatches.enabled": "false", "spark.sql.streaming.join.stateFormatVersion": "3"}

MATCHED = "raceId long, driverId long, stop string, lap int, stop_ms int, lap_ms int, position int"


def start_stops_with_laps(spark: SparkSession, landing_root: str, wh: Warehouse, checkpoint: str, days: int = 28):
    """Match each pit stop with the lap it was made on, whichever comes first, if their drops are at most ``days`` apart. Rows that
    can't match any more are forgotten; of every stop and lap only its key stays, so that later versions of it don't count."""
    stops = (feed_stream(spark, "pit_stops", landing_root).dropna(subset=["raceId", "driverId", "stop", "lap"])
             .select("raceId", "driverId", "stop", "lap", F.col("milliseconds").alias("stop_ms"), drop_time().alias("stop_drop"))
             .withWatermark("stop_drop", "0 seconds").dropDuplicates(["raceId", "driverId", "stop"]))
    laps = (feed_stream(spark, "lap_times", landing_root).dropna(subset=["raceId", "driverId", "lap", "milliseconds"])
            .select(F.col("raceId").alias("_race"), F.col("driverId").alias("_driver"), F.col("lap").alias("_lap"),
                    F.col("milliseconds").alias("lap_ms"), "position", drop_time().alias("lap_drop"))
            .withWatermark("lap_drop", "0 seconds").dropDuplicates(["_race", "_driver", "_lap"]))
    near = F.expr(f"stop_drop >= lap_drop - interval {days} days and stop_drop <= lap_drop + interval {days} days")
    same = (F.col("raceId") == F.col("_race")) & (F.col("driverId") == F.col("_driver")) & (F.col("lap") == F.col("_lap"))
    matched = stops.join(laps, same & near).select("raceId", "driverId", "stop", "lap", "stop_ms", "lap_ms", "position")
    return start(matched, "append", batch_writer(wh.path("live", "stops_with_laps")), checkpoint, MATCHING)


def stops_with_laps(wh: Warehouse) -> DataFrame:
    return read_batches(wh.spark, wh.path("live", "stops_with_laps"), MATCHED).drop("batch")


# -- final races -----------------------------------------------------------------------------------

FINALITY = "raceId long, results long, final_date date, late_corrections long"
# The last drop (as days since the epoch) before the race was final, what it held until then, and what came afterwards.
RACE_STATE = "last int, final boolean, results array<long>, late array<string>"


def follow_race(quiet: int) -> Callable:
    """State of one race: it is final once ``quiet`` days have passed without a drop that holds rows of it."""

    def follow(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, final, results, late = state.get if state.exists else (None, False, [], [])
        results, late = set(results), set(late)
        if state.hasTimedOut:
            final = True
        else:
            new = pd.concat(rows)
            for day, own in new.groupby("day"):
                final = final or (last is not None and day > last + quiet)
                if final:
                    late.update(f"{r}:{day}" for r in own["resultId"])
                else:
                    last = int(day)
                    results.update(int(r) for r in own["resultId"])
        state.update((last, final, sorted(results), sorted(late)))
        if not final:
            # Fires when a drop of the final day or later has come.
            state.setTimeoutTimestamp(max((last + quiet) * DAY_MS - 1, state.getCurrentWatermarkMs() + 1))
        final_date = pd.Timestamp(0).date() + pd.Timedelta(days=last + quiet) if final else None
        yield pd.DataFrame({"raceId": [key[0]], "results": [len(results)], "final_date": [final_date], "late_corrections": [len(late)]})

    return follow


def start_result_finality(spark: SparkSession, landing_root: str, wh: Warehouse, checkpoint: str, quiet: int = 14):
    """Declare races final after ``quiet`` days without new rows of theirs, and count corrections that come later."""
    rows = (feed_stream(spark, "results", landing_root).where(F.col("raceId").isNotNull())
            .select("raceId", "resultId", F.unix_date(F.to_date("file_date")).alias("day"), drop_time().alias("drop_time"))
            .withWatermark("drop_time", "0 seconds"))
    races = rows.groupBy("raceId").applyInPandasWithState(follow_race(quiet), FINALITY, RACE_STATE, "update", GroupStateTimeout.EventTimeTimeout)
    return start(races, "update", batch_writer(wh.path("live", "final_races")), checkpoint)


def result_finality(wh: Warehouse) -> DataFrame:
    return keep_max_by(read_batches(wh.spark, wh.path("live", "final_races"), FINALITY), ["raceId"], F.col("batch")).drop("batch")


STREAM_WEEKLY_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT resultId, file_date, x.raceId, points::DOUBLE AS points, ra.date, CAST(date_trunc('week', ra.date) AS DATE) AS week_start
  FROM results x JOIN races ra ON x.raceId = ra.raceId WHERE ra.date IS NOT NULL
), newest AS (SELECT file_date, max(date) AS d FROM r GROUP BY file_date),
before AS (SELECT a.file_date, max(b.d) AS d FROM newest a LEFT JOIN newest b ON b.file_date < a.file_date GROUP BY a.file_date),
marked AS (SELECT r.*, coalesce(b.d > week_start + 13, false) AS late FROM r JOIN before b ON r.file_date = b.file_date),
counted AS (SELECT * FROM marked WHERE NOT late QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date) = 1)
SELECT m.week_start, coalesce(any_value(c.races), 0) AS races, coalesce(any_value(c.results), 0) AS results,
       coalesce(any_value(c.points), 0) AS points, count(DISTINCT (m.resultId, m.file_date)) FILTER (WHERE m.late) AS late_rows
FROM marked m LEFT JOIN (SELECT week_start, count(DISTINCT raceId) AS races, count(*) AS results, coalesce(sum(points), 0) AS points
                         FROM counted GROUP BY week_start) c ON m.week_start = c.week_start
GROUP BY m.week_start"""

STREAM_STOPS_WITH_LAPS_SQL = """
WITH s AS (SELECT * FROM pit_stops WHERE driverId IS NOT NULL AND stop IS NOT NULL AND lap IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date) = 1),
l AS (SELECT * FROM lap_times WHERE driverId IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date) = 1)
SELECT s.raceId, s.driverId, s.stop, s.lap, s.milliseconds AS stop_ms, l.milliseconds AS lap_ms, l.position
FROM s JOIN l ON s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap
WHERE abs(s.file_date::DATE - l.file_date::DATE) <= 28"""

STREAM_RESULT_FINALITY_SQL = """
WITH d AS (SELECT DISTINCT raceId, file_date::DATE AS d FROM results WHERE raceId IS NOT NULL),
quiet AS (SELECT raceId, d, lead(d) OVER (PARTITION BY raceId ORDER BY d) AS next FROM d),
f AS (SELECT raceId, min(d) AS f FROM quiet WHERE next IS NULL OR next > d + 14 GROUP BY raceId),
z AS (SELECT raceId, f, CASE WHEN f + 14 <= (SELECT max(file_date::DATE) FROM results) THEN CAST(f + 14 AS DATE) END AS final_date FROM f)
SELECT z.raceId, count(DISTINCT resultId) FILTER (WHERE r.file_date::DATE <= f) AS results, any_value(final_date) AS final_date,
       count(DISTINCT (resultId, r.file_date)) FILTER (WHERE r.file_date::DATE > f) AS late_corrections
FROM z JOIN results r ON z.raceId = r.raceId GROUP BY z.raceId"""
