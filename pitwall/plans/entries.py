"""One row per car and race, and the pace of each stint between its pit stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import display_name
from pitwall.operators.tables import TableSpec, Warehouse
from pitwall.operators.versions import current_laps, current_qualifying, current_results, keep_max_by
from pitwall.plans import race_stats
from pitwall.plans.sql_common import CURRENT_LAPS_CTE, CURRENT_QUALIFYING_CTE, CURRENT_RACED_CTE, CURRENT_STOPS_CTE
from pitwall.sources.schemas import columns

CAR = ["raceId", "driverId"]


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps and pace of every stint of a car: a stop ends a stint, and its own lap is left out of the mean. Stops on laps that were
    not timed end stints too."""
    laps = current_laps(lap_times, ["lap", "milliseconds"]).drop("file_date")
    made = pit_stops.where(F.col("driverId").isNotNull() & F.col("lap").isNotNull())
    stops = (keep_max_by(made, [*CAR, "stop"], F.col("file_date"), ["lap"]).select(*CAR, "lap").distinct().withColumn("stopped", F.lit(1)))
    before = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    placed = (laps.join(stops, [*CAR, "lap"], "full_outer")
              .withColumn("stint", (1 + F.coalesce(F.sum("stopped").over(before), F.lit(0))).cast("int")).where(F.col("milliseconds").isNotNull()))
    return placed.groupBy(*CAR, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"), F.min("milliseconds").alias("best_ms"),
        F.avg(F.when(F.col("stopped").isNull(), F.col("milliseconds"))).alias("mean_ms"))


STINT_PACE_SQL = "WITH " + CURRENT_LAPS_CTE + """,
made AS (SELECT * FROM pit_stops WHERE driverId IS NOT NULL AND lap IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
placed AS (
  SELECT l.*, 1 + (SELECT count(DISTINCT m.lap) FROM made m WHERE m.raceId = l.raceId AND m.driverId = l.driverId AND m.lap < l.lap) AS stint,
         EXISTS (SELECT 1 FROM made m WHERE m.raceId = l.raceId AND m.driverId = l.driverId AND m.lap = l.lap) AS stopped
  FROM laps l
)
SELECT raceId, driverId, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       min(milliseconds) AS best_ms, avg(milliseconds) FILTER (WHERE NOT stopped) AS mean_ms
FROM placed GROUP BY raceId, driverId, stint"""


ENTRY_FACTS = TableSpec("race_entry_facts", "presentation", columns(
    "raceId BIGINT, driverId BIGINT, year INT, circuitId BIGINT, driver_name STRING, constructorId BIGINT, team STRING, grid INT, "
    "position INT, points FLOAT, qualifying_position INT, stops BIGINT, pit_ms BIGINT, laps_timed BIGINT, best_ms INT, mean_ms DOUBLE, "
    "laps_led BIGINT"), keys=("raceId", "driverId"), partition_by="year")


def refresh_entry_facts(wh: Warehouse, t: dict[str, DataFrame]) -> DataFrame:
    """Build the table of race entries anew from the raw tables ``t``: one row per current result, whatever else is known of it.
    Each other table is brought to one row per car and race first, so that none drops or doubles an entry."""
    entries = (current_results(t["results"], [*CAR, "constructorId", "grid", "position", "points"])
               .join(t["races"].select("raceId", "year", "circuitId"), "raceId"))
    starts = (current_qualifying(t["qualifying"], [*CAR, "position"]).where(F.col("position").isNotNull()).groupBy(*CAR)
              .agg(F.min_by("position", "qualifyId").alias("qualifying_position")))
    stops = race_stats.pit_stop_summary(t["pit_stops"]).select(*CAR, "stops", F.col("total_ms").alias("pit_ms"))
    pace = race_stats.driver_race_pace(t["lap_times"]).select(*CAR, F.col("laps").alias("laps_timed"), "best_ms", "mean_ms")
    led = race_stats.laps_led(t["lap_times"]).select(*CAR, F.col("laps_led").alias("led"))
    wide = entries.join(t["drivers"].select("driverId", display_name(F.col("name")).alias("driver_name")), "driverId", "left")
    wide = wide.join(t["constructors"].select("constructorId", F.col("name").alias("team")), "constructorId", "left")
    for facts in (starts, stops, pace, led):
        wide = wide.join(facts, CAR, "left")
    wh.overwrite(ENTRY_FACTS, wide.withColumn("laps_led", F.when(F.col("laps_timed").isNotNull(), F.coalesce("led", F.lit(0)))))
    return wh.read(ENTRY_FACTS)


RACE_ENTRY_FACTS_SQL = "WITH " + ",".join([CURRENT_RACED_CTE, CURRENT_LAPS_CTE, CURRENT_STOPS_CTE, CURRENT_QUALIFYING_CTE]) + """,
q AS (SELECT raceId, driverId, arg_min(position, qualifyId) AS p FROM quali WHERE position IS NOT NULL GROUP BY ALL),
s AS (SELECT raceId, driverId, count(DISTINCT stop) AS n, sum(milliseconds) AS ms FROM stops GROUP BY ALL),
l AS (SELECT raceId, driverId, count(*) AS n, min(milliseconds) AS best, avg(milliseconds) AS mean,
             count(*) FILTER (WHERE position = 1) AS led FROM laps GROUP BY ALL)
SELECT r.raceId, r.driverId, r.year, r.circuitId, d.name.forename || ' ' || d.name.surname AS driver_name, r.constructorId, c.name AS team,
       r.grid, r.position, r.points, q.p AS qualifying_position, s.n AS stops, CAST(s.ms AS BIGINT) AS pit_ms, l.n AS laps_timed,
       l.best AS best_ms, l.mean AS mean_ms, l.led AS laps_led
FROM raced r LEFT JOIN drivers d ON r.driverId = d.driverId LEFT JOIN constructors c ON r.constructorId = c.constructorId
LEFT JOIN q ON r.raceId = q.raceId AND r.driverId = q.driverId LEFT JOIN s ON r.raceId = s.raceId AND r.driverId = s.driverId
LEFT JOIN l ON r.raceId = l.raceId AND r.driverId = l.driverId"""
