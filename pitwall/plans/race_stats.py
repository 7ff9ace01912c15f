"""Race statistics from lap timing, pit stops, qualifying and results.

All inputs are raw archive tables; each function first takes the current
version of every fact, then aggregates.  Windows are partitioned by race and
driver (or race and lap), so no window partition outgrows one race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import duration_ms, is_blank_marker
from pitwall.operators.versions import (
    current_laps, current_qualifying, current_results, current_stops, with_race,
)
from pitwall.plans.sql_common import (
    CURRENT_LAPS_CTE, CURRENT_QUALIFYING_CTE, CURRENT_RACED_CTE, CURRENT_RESULTS_CTE,
    CURRENT_STOPS_CTE,
)


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Fastest lap of every race; ties go to the lower lap, then driver."""
    laps = current_laps(lap_times, ["raceId", "driverId", "lap", "milliseconds", "time"])
    best = laps.groupBy("raceId").agg(F.min_by(
        F.struct("driverId", "lap", "milliseconds", "time"),
        F.struct("milliseconds", "lap", "driverId")).alias("b"))
    return best.select("raceId", "b.driverId", "b.lap", "b.milliseconds", "b.time")


FASTEST_LAPS_SQL = "WITH " + CURRENT_LAPS_CTE + """
SELECT raceId, arg_min({'v': driverId}, (milliseconds, lap, driverId)).v AS driverId,
       arg_min({'v': lap}, (milliseconds, lap, driverId)).v AS lap, min(milliseconds) AS milliseconds,
       arg_min({'v': time}, (milliseconds, lap, driverId)).v AS time
FROM laps GROUP BY raceId"""


def driver_race_pace(lap_times: DataFrame) -> DataFrame:
    """Laps timed, best, mean and total lap time per race and driver."""
    laps = current_laps(lap_times, ["raceId", "driverId", "lap", "milliseconds"])
    return laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"), F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"))


DRIVER_RACE_PACE_SQL = "WITH " + CURRENT_LAPS_CTE + """
SELECT raceId, driverId, count(*) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM laps GROUP BY raceId, driverId"""


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total, fastest and longest stop time per race and driver."""
    stops = current_stops(pit_stops, ["raceId", "driverId", "stop", "milliseconds"])
    return stops.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"), F.max("milliseconds").alias("longest_ms"))


PIT_STOP_SUMMARY_SQL = "WITH " + CURRENT_STOPS_CTE + """
SELECT raceId, driverId, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms, max(milliseconds) AS longest_ms
FROM stops GROUP BY raceId, driverId"""


def fastest_pit_stops_by_team(pit_stops: DataFrame, results: DataFrame,
                              races: DataFrame) -> DataFrame:
    """Fastest stop per season and team, with the race and driver that made it."""
    stops = current_stops(pit_stops, ["raceId", "driverId", "stop", "milliseconds"])
    cur = current_results(results, ["raceId", "driverId", "constructorId"]).where(
        F.col("constructorId").isNotNull()).select("raceId", "driverId", "constructorId")
    joined = with_race(stops.join(cur, ["raceId", "driverId"]), races, ["year"])
    best = joined.groupBy("year", "constructorId").agg(F.min_by(
        F.struct("milliseconds", "raceId", "driverId"),
        F.struct("milliseconds", "raceId", "driverId", "stop")).alias("b"))
    return best.select("year", "constructorId", F.col("b.milliseconds").alias("fastest_ms"),
                       "b.raceId", "b.driverId")


FASTEST_PIT_STOPS_BY_TEAM_SQL = "WITH " + CURRENT_STOPS_CTE + "," + CURRENT_RESULTS_CTE + """
, j AS (
  SELECT ra.year, cur.constructorId, s.milliseconds, s.raceId, s.driverId, s.stop
  FROM stops s JOIN cur ON s.raceId = cur.raceId AND s.driverId = cur.driverId
  JOIN races ra ON s.raceId = ra.raceId WHERE cur.constructorId IS NOT NULL
)
SELECT year, constructorId, min(milliseconds) AS fastest_ms,
       arg_min({'v': raceId}, (milliseconds, raceId, driverId, stop)).v AS raceId,
       arg_min({'v': driverId}, (milliseconds, raceId, driverId, stop)).v AS driverId
FROM j GROUP BY year, constructorId"""


def positions_gained(results: DataFrame) -> DataFrame:
    """Places gained from grid to finish for classified cars that started on the grid."""
    cur = current_results(results, ["raceId", "driverId", "grid", "position"])
    return (cur.where(F.col("grid").isNotNull() & F.col("position").isNotNull()
                      & (F.col("grid") > 0))
            .select("raceId", "driverId", "grid", "position",
                    (F.col("grid") - F.col("position")).alias("gained")))


POSITIONS_GAINED_SQL = "WITH " + CURRENT_RESULTS_CTE + """
SELECT raceId, driverId, grid, position, grid - position AS gained
FROM cur WHERE grid IS NOT NULL AND position IS NOT NULL AND grid > 0"""


def qualifying_summary(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Sessions, poles and final-session appearances per season and driver."""
    q = current_qualifying(qualifying, ["qualifyId", "raceId", "driverId", "position", "q3"])
    q = with_race(q.where(F.col("driverId").isNotNull()), races, ["year"])
    return q.groupBy("year", "driverId").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("position") == 1).alias("poles"),
        F.count_if(~is_blank_marker(F.col("q3"))).alias("final_sessions"))


QUALIFYING_SUMMARY_SQL = "WITH " + CURRENT_QUALIFYING_CTE + """
SELECT ra.year, q.driverId, count(*) AS sessions, count(*) FILTER (WHERE q.position = 1) AS poles,
       count(*) FILTER (WHERE q.q3 IS NOT NULL AND trim(q.q3) <> '' AND trim(q.q3) <> '\\N')
         AS final_sessions
FROM quali q JOIN races ra ON q.raceId = ra.raceId
WHERE q.driverId IS NOT NULL GROUP BY ra.year, q.driverId"""


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps led per race and driver, and the first lap led."""
    laps = current_laps(lap_times, ["raceId", "driverId", "lap", "position", "milliseconds"])
    return (laps.where(F.col("position") == 1).groupBy("raceId", "driverId")
            .agg(F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_lap_led")))


LAPS_LED_SQL = "WITH " + CURRENT_LAPS_CTE + """
SELECT raceId, driverId, count(*) AS laps_led, min(lap) AS first_lap_led
FROM laps WHERE position = 1 GROUP BY raceId, driverId"""


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost lap by lap: each lap with a position compared
    with the driver's previous lap that had one."""
    laps = current_laps(lap_times, ["raceId", "driverId", "lap", "position", "milliseconds"])
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    positioned = laps.where(F.col("position").isNotNull()).withColumn(
        "_d", F.col("position") - F.lag("position").over(w))
    moves = positioned.groupBy("raceId", "driverId").agg(
        F.sum(F.when(F.col("_d") < 0, -F.col("_d")).otherwise(0)).cast("bigint").alias("places_gained"),
        F.sum(F.when(F.col("_d") > 0, F.col("_d")).otherwise(0)).cast("bigint").alias("places_lost"))
    drivers = laps.select("raceId", "driverId").distinct()
    return (drivers.join(moves, ["raceId", "driverId"], "left")
            .select("raceId", "driverId",
                    F.coalesce("places_gained", F.lit(0)).cast("bigint").alias("places_gained"),
                    F.coalesce("places_lost", F.lit(0)).cast("bigint").alias("places_lost")))


LAP_POSITION_CHANGES_SQL = "WITH " + CURRENT_LAPS_CTE + """
, d AS (
  SELECT raceId, driverId,
         position - lag(position) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS delta
  FROM laps WHERE position IS NOT NULL
), m AS (
  SELECT raceId, driverId,
         sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS g,
         sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS l
  FROM d GROUP BY raceId, driverId
)
SELECT k.raceId, k.driverId, CAST(coalesce(m.g, 0) AS BIGINT) AS places_gained,
       CAST(coalesce(m.l, 0) AS BIGINT) AS places_lost
FROM (SELECT DISTINCT raceId, driverId FROM laps) k
LEFT JOIN m ON k.raceId = m.raceId AND k.driverId = m.driverId"""


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Running race time at every lap and the gap to the fastest running time
    at that lap in the same race."""
    laps = current_laps(lap_times, ["raceId", "driverId", "lap", "milliseconds"])
    run = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    elapsed = laps.withColumn("elapsed_ms", F.sum(F.col("milliseconds").cast("bigint")).over(run))
    at_lap = Window.partitionBy("raceId", "lap")
    return elapsed.select("raceId", "driverId", "lap", "elapsed_ms",
                          (F.col("elapsed_ms") - F.min("elapsed_ms").over(at_lap)).alias("gap_ms"))


GAP_TO_LEADER_SQL = "WITH " + CURRENT_LAPS_CTE + """
, e AS (
  SELECT raceId, driverId, lap,
         CAST(sum(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_ms
  FROM laps
)
SELECT raceId, driverId, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_ms FROM e"""


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and pair of team-mates: shared races and who finished ahead.

    Pairs come from a self-join on (race, team); a team fields a handful of
    cars per race, so the pair count per race stays small."""
    cur = current_results(results, ["raceId", "driverId", "constructorId", "positionOrder"]).where(
        F.col("constructorId").isNotNull())
    cur = with_race(cur.select("raceId", "driverId", "constructorId", "positionOrder"),
                    races, ["year"])
    a = cur.select("raceId", "constructorId", "year", F.col("driverId").alias("driver_a"),
                   F.col("positionOrder").alias("po_a"))
    b = cur.select("raceId", "constructorId", F.col("driverId").alias("driver_b"),
                   F.col("positionOrder").alias("po_b"))
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("year", "constructorId", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("po_a") < F.col("po_b")).alias("a_ahead"),
        F.count_if(F.col("po_b") < F.col("po_a")).alias("b_ahead"))


TEAMMATE_HEAD_TO_HEAD_SQL = "WITH " + CURRENT_RACED_CTE + """
SELECT a.year, a.constructorId, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races,
       count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS a_ahead,
       count(*) FILTER (WHERE b.positionOrder < a.positionOrder) AS b_ahead
FROM raced a JOIN raced b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
WHERE a.driverId < b.driverId AND a.constructorId IS NOT NULL
GROUP BY a.year, a.constructorId, a.driverId, b.driverId"""


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest lap ever timed at each circuit; ties to the earlier race date,
    then lower race, driver and lap."""
    laps = current_laps(lap_times, ["raceId", "driverId", "lap", "milliseconds"])
    laps = with_race(laps, races, ["circuitId", "year", "date"])
    best = laps.groupBy("circuitId").agg(F.min_by(
        F.struct("raceId", "year", "driverId", "lap", "milliseconds"),
        F.struct("milliseconds", F.col("date").isNull().alias("_undated"), "date", "raceId",
                 "driverId", "lap")).alias("b"))
    return best.select("circuitId", "b.raceId", "b.year", "b.driverId", "b.lap", "b.milliseconds")


CIRCUIT_LAP_RECORDS_SQL = "WITH " + CURRENT_LAPS_CTE + """
, j AS (SELECT l.*, ra.circuitId, ra.year, ra.date FROM laps l JOIN races ra ON l.raceId = ra.raceId)
SELECT circuitId,
       arg_min({'v': raceId}, (milliseconds, date IS NULL, date, raceId, driverId, lap)).v AS raceId,
       arg_min({'v': year}, (milliseconds, date IS NULL, date, raceId, driverId, lap)).v AS year,
       arg_min({'v': driverId}, (milliseconds, date IS NULL, date, raceId, driverId, lap)).v AS driverId,
       arg_min({'v': lap}, (milliseconds, date IS NULL, date, raceId, driverId, lap)).v AS lap,
       min(milliseconds) AS milliseconds
FROM j GROUP BY circuitId"""


def grid_vs_qualifying(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Qualifying position against the actual grid; a 0 grid is a pit-lane start."""
    cur = current_results(results, ["raceId", "driverId", "grid"])
    cur = cur.join(races.select("raceId"), "raceId", "left_semi").where(F.col("grid").isNotNull())
    q = current_qualifying(qualifying, ["qualifyId", "raceId", "driverId", "position"]).where(
        F.col("position").isNotNull())
    qpos = q.groupBy("raceId", "driverId").agg(
        F.min_by("position", "qualifyId").alias("qualifying_position"))
    j = cur.select("raceId", "driverId", "grid").join(qpos, ["raceId", "driverId"])
    pit = F.col("grid") == 0
    return j.select("raceId", "driverId", "qualifying_position", "grid",
                    pit.alias("pit_lane_start"),
                    F.when(~pit, F.col("grid") - F.col("qualifying_position")).alias("grid_change"))


GRID_VS_QUALIFYING_SQL = "WITH " + CURRENT_RESULTS_CTE + "," + CURRENT_QUALIFYING_CTE + """
, qp AS (
  SELECT raceId, driverId, arg_min(position, qualifyId) AS qualifying_position
  FROM quali WHERE position IS NOT NULL GROUP BY raceId, driverId
)
SELECT c.raceId, c.driverId, qp.qualifying_position, c.grid, c.grid = 0 AS pit_lane_start,
       CASE WHEN c.grid = 0 THEN NULL ELSE c.grid - qp.qualifying_position END AS grid_change
FROM cur c JOIN qp ON c.raceId = qp.raceId AND c.driverId = qp.driverId
WHERE c.grid IS NOT NULL AND c.raceId IN (SELECT raceId FROM races)"""


def slow_lap_flags(lap_times: DataFrame, factor: float = 1.15) -> DataFrame:
    """Laps slower than ``factor`` times the driver's median lap in that race.

    The median is exact (mean of the two middle values for an even count);
    each group holds one driver's laps of one race."""
    laps = current_laps(lap_times, ["raceId", "driverId", "lap", "milliseconds"])
    med = laps.groupBy("raceId", "driverId").agg(
        F.percentile(F.col("milliseconds").cast("double"), 0.5).alias("_median"))
    j = laps.join(med, ["raceId", "driverId"])
    return (j.where(F.col("milliseconds") > F.lit(factor) * F.col("_median"))
            .select("raceId", "driverId", "lap", "milliseconds",
                    (F.col("milliseconds") / F.col("_median")).alias("ratio")))


SLOW_LAP_FLAGS_SQL = "WITH " + CURRENT_LAPS_CTE + """
, m AS (SELECT raceId, driverId, median(milliseconds::DOUBLE) AS med FROM laps GROUP BY raceId, driverId)
SELECT l.raceId, l.driverId, l.lap, l.milliseconds, l.milliseconds / m.med AS ratio
FROM laps l JOIN m ON l.raceId = m.raceId AND l.driverId = m.driverId
WHERE l.milliseconds > 1.15 * m.med"""


def approx_lap_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per race.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; rank error is at most 1/``accuracy`` of the laps."""
    laps = current_laps(lap_times, ["raceId", "driverId", "lap", "milliseconds"])
    q = laps.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("raceId", "laps", F.col("_q")[0].cast("double").alias("median_ms"),
                    F.col("_q")[1].cast("double").alias("p90_ms"))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each driver's best qualifying time in a race (fastest of the sessions
    with a valid time) and the gap to the best time of that race."""
    q = current_qualifying(qualifying, ["qualifyId", "raceId", "driverId", "q1", "q2", "q3"])
    best = (q.where(F.col("driverId").isNotNull())
            .withColumn("_best", F.least(duration_ms(F.col("q1")), duration_ms(F.col("q2")),
                                         duration_ms(F.col("q3"))))
            .where(F.col("_best").isNotNull())
            .groupBy("raceId", "driverId").agg(F.min("_best").alias("best_ms")))
    pole = Window.partitionBy("raceId")
    return best.withColumn("gap_ms", F.col("best_ms") - F.min("best_ms").over(pole))


def _duration_sql(c: str) -> str:
    # Same rule as functions.columns.duration_ms.
    pat = r"'^(?:(\d+):)?(\d{1,2}\.\d{1,3})$'"
    return (f"CASE WHEN regexp_matches({c}, {pat}) THEN CAST("
            f"coalesce(TRY_CAST(nullif(regexp_extract({c}, {pat}, 1), '') AS INTEGER), 0) * 60000"
            f" + round(CAST(regexp_extract({c}, {pat}, 2) AS DOUBLE) * 1000) AS INTEGER) END")


QUALIFYING_GAP_TO_POLE_SQL = "WITH " + CURRENT_QUALIFYING_CTE + f"""
, b AS (
  SELECT raceId, driverId, min(least({_duration_sql('q1')}, {_duration_sql('q2')},
                                     {_duration_sql('q3')})) AS best_ms
  FROM quali WHERE driverId IS NOT NULL GROUP BY raceId, driverId
)
SELECT raceId, driverId, best_ms, best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_ms
FROM b WHERE best_ms IS NOT NULL"""


def teammate_qualifying_battles(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and pair of team-mates: shared qualifying sessions and
    who qualified ahead.  A driver's session in a race is the lowest
    qualifying id with a position."""
    q = current_qualifying(qualifying, ["qualifyId", "raceId", "driverId", "constructorId",
                                        "position"])
    q = (q.where(F.col("driverId").isNotNull() & F.col("position").isNotNull())
         .groupBy("raceId", "driverId").agg(
             F.min_by(F.struct("constructorId", "position"), "qualifyId").alias("_q"))
         .select("raceId", "driverId", F.col("_q.constructorId").alias("constructorId"),
                 F.col("_q.position").alias("position")))
    q = with_race(q, races, ["year"])
    a = q.select("raceId", "constructorId", "year", F.col("driverId").alias("driver_a"),
                 F.col("position").alias("pos_a"))
    b = q.select("raceId", "constructorId", F.col("driverId").alias("driver_b"),
                 F.col("position").alias("pos_b"))
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("year", "constructorId", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("pos_a") < F.col("pos_b")).alias("a_ahead"),
        F.count_if(F.col("pos_b") < F.col("pos_a")).alias("b_ahead"))


TEAMMATE_QUALIFYING_BATTLES_SQL = "WITH " + CURRENT_QUALIFYING_CTE + """
, q AS (
  SELECT raceId, driverId, arg_min({'c': constructorId, 'p': position}, qualifyId) AS s
  FROM quali WHERE driverId IS NOT NULL AND position IS NOT NULL GROUP BY raceId, driverId
), j AS (
  SELECT q.raceId, q.driverId, q.s.c AS constructorId, q.s.p AS position, ra.year
  FROM q JOIN races ra ON q.raceId = ra.raceId
)
SELECT a.year, a.constructorId, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS sessions, count(*) FILTER (WHERE a.position < b.position) AS a_ahead,
       count(*) FILTER (WHERE b.position < a.position) AS b_ahead
FROM j a JOIN j b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
WHERE a.driverId < b.driverId
GROUP BY a.year, a.constructorId, a.driverId, b.driverId"""
