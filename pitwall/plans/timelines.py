"""Reports that relate facts over time: form before qualifying, line-ups, and what each drop changed in the standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_within
from pitwall.operators.temporal import latest_before, overlapping_pairs
from pitwall.operators.versions import current_qualifying, current_results
from pitwall.plans.season_stats import career_stints
from pitwall.plans.sql_common import CURRENT_QUALIFYING_CTE, CURRENT_RACED_CTE, RACE_RESULTS_SOURCE_CTE


def form_before_qualifying(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """For each qualifying entry the driver's latest race start before that race: where it was, how long ago, for which team and
    with which result. Entries and starts in races without a date are left out."""
    dated = races.where(F.col("date").isNotNull()).select("raceId", "date")
    entries = (current_qualifying(qualifying, ["qualifyId", "raceId", "driverId"]).where(F.col("driverId").isNotNull())
               .join(dated, "raceId").select("qualifyId", "raceId", "driverId", "date"))
    starts = current_results(results, ["raceId", "driverId", "constructorId", "position"]).join(dated, "raceId").select(
        "driverId", "date", "raceId", F.col("raceId").alias("previous_raceId"), F.col("date").alias("previous_date"),
        F.col("constructorId").alias("previous_constructorId"), F.col("position").alias("previous_position"))
    found = latest_before(entries, starts, ["driverId"], "date",
                          ["previous_raceId", "previous_date", "previous_constructorId", "previous_position"], tie="raceId")
    return found.select("qualifyId", "raceId", "driverId", "previous_raceId", F.datediff("date", "previous_date").alias("days_since"),
                        "previous_constructorId", "previous_position")


FORM_BEFORE_QUALIFYING_SQL = "WITH " + CURRENT_RACED_CTE + "," + CURRENT_QUALIFYING_CTE + """
, entries AS (
  SELECT q.qualifyId, q.raceId, q.driverId, ra.date FROM quali q JOIN races ra ON q.raceId = ra.raceId
  WHERE q.driverId IS NOT NULL AND ra.date IS NOT NULL
), previous AS (
  SELECT e.qualifyId, arg_max({'r': s.raceId, 'd': s.date, 'c': s.constructorId, 'p': s.position}, (s.date, s.raceId)) AS s
  FROM entries e JOIN raced s ON e.driverId = s.driverId AND s.date < e.date GROUP BY e.qualifyId
)
SELECT e.qualifyId, e.raceId, e.driverId, p.s.r AS previous_raceId, CAST(e.date - p.s.d AS INTEGER) AS days_since,
       p.s.c AS previous_constructorId, p.s.p AS previous_position
FROM entries e LEFT JOIN previous p ON e.qualifyId = p.qualifyId"""


def overlapping_team_stints(results: DataFrame, races: DataFrame) -> DataFrame:
    """Pairs of drivers who were with one team at the same time, whether or not they ever shared a race. A stint lasts from the
    first to the last day of its races."""
    stints = (career_stints(results, races).where(F.col("constructorId").isNotNull() & F.col("first_day").isNotNull())
              .select("constructorId", "driverId", "first_raceId", F.unix_date("first_day").alias("start"), F.unix_date("last_day").alias("end")))
    pairs = overlapping_pairs(stints, ["constructorId"], "start", "end", 365, lambda a, b: a["driverId"] < b["driverId"])
    day = F.date_from_unix_date
    return pairs.select(
        F.col("a.constructorId").alias("constructorId"), F.col("a.driverId").alias("driver_a"), F.col("a.first_raceId").alias("a_first_raceId"),
        F.col("b.driverId").alias("driver_b"), F.col("b.first_raceId").alias("b_first_raceId"),
        day(F.greatest("a.start", "b.start")).alias("overlap_start"), day(F.least("a.end", "b.end")).alias("overlap_end"))


OVERLAPPING_TEAM_STINTS_SQL = "WITH " + CURRENT_RACED_CTE + """
, o AS (
  SELECT *, CASE WHEN lag(raceId) OVER w IS NULL THEN 1 WHEN constructorId IS NOT DISTINCT FROM lag(constructorId) OVER w THEN 0
                 ELSE 1 END AS new_stint
  FROM raced WINDOW w AS (PARTITION BY driverId ORDER BY date, raceId)
), s AS (
  SELECT *, sum(new_stint) OVER (PARTITION BY driverId ORDER BY date, raceId ROWS UNBOUNDED PRECEDING) AS stint FROM o
), t AS (
  SELECT driverId, any_value(constructorId) AS team, arg_min(raceId, (date IS NULL, date, raceId)) AS first_race,
         min(date) AS f, max(date) AS l FROM s GROUP BY driverId, stint
)
SELECT a.team AS constructorId, a.driverId AS driver_a, a.first_race AS a_first_raceId, b.driverId AS driver_b,
       b.first_race AS b_first_raceId, greatest(a.f, b.f) AS overlap_start, least(a.l, b.l) AS overlap_end
FROM t a JOIN t b ON a.team = b.team AND a.driverId < b.driverId AND a.f <= b.l AND b.f <= a.l"""


def standings_changes(source: DataFrame) -> DataFrame:
    """What each drop changed in the driver standings: rows that are new, or whose points, wins or rank differ afterwards.

    ``source`` holds each drop's denormalised results (race_id, race_year, driver_name, driver_nationality, points, position,
    file_date). A race and driver name keeps its row until a later drop brings another, so every row counts from its own drop to
    the next of its key. Summing what starts and ends with each drop gives all versions of the standings in one pass. Only the
    drops that touch a season make a version of it."""
    key = ["race_id", "driver_name"]
    named = source.where(F.col("driver_name").isNotNull())
    per_drop = named.groupBy(*key, "file_date").agg(F.count(F.lit(1)).alias("_n"))
    drops = Window.partitionBy(*key).orderBy("file_date")
    # A later drop's row replaces every row that the first one inserted.
    spans = per_drop.select(*key, "file_date", F.lead("file_date").over(drops).alias("_next"),
                            F.when(F.row_number().over(drops) > 1, F.first("_n").over(drops)).otherwise(1).alias("_copies"))
    group = ["race_year", "driver_name", "driver_nationality"]
    points, win = F.col("points").cast("double"), F.coalesce(F.col("position") == 1, F.lit(False)).cast("bigint")
    change = lambda drop, sign: F.struct(F.col(drop).alias("file_date"), (sign * F.col("_copies")).alias("rows"))
    deltas = (named.join(spans, [*key, "file_date"])
              .select(*group, points.alias("points"), win.alias("win"), F.explode(F.array(change("file_date", 1), change("_next", -1))).alias("_c"))
              .where("_c.file_date is not null").groupBy(*group, "_c.file_date")
              .agg(F.sum(F.coalesce("points", F.lit(0.0)) * F.col("_c.rows")).alias("points"),
                   F.sum(F.when(F.col("points").isNotNull(), F.col("_c.rows")).otherwise(0)).alias("scored"),
                   F.sum(F.col("win") * F.col("_c.rows")).alias("wins"), F.sum("_c.rows").alias("rows")))
    own = Window.partitionBy(*group).orderBy("file_date")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = deltas.select(*group, "file_date", F.lead("file_date").over(own).alias("_next"),
                           *[F.sum(c).over(so_far).alias(c) for c in ("points", "scored", "wins", "rows")]).where("rows > 0")
    # One row per season: small enough for every task, so totals are repeated for the drops that leave them as they are only where they get ranks.
    touched = named.groupBy(F.col("race_year").alias("_year")).agg(F.collect_set("file_date").alias("_drops"))
    lasting = F.filter("_drops", lambda d: (d >= F.col("file_date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    versions = (totals.join(F.broadcast(touched), F.col("race_year").eqNullSafe(F.col("_year")))
                .select(*group, F.explode(lasting).alias("file_date"), F.when(F.col("scored") > 0, F.col("points")).alias("points"), "wins"))
    ranked = rank_within(versions, ["race_year", "file_date"], [F.col("points").desc_nulls_last(), F.col("wins").desc()], "rank")
    measures = ["points", "wins", "rank"]
    pairs = ranked.select("*", F.lag(F.struct(*measures)).over(own).alias("_before"))
    differs = F.col("_before").isNull()
    for m in measures:
        differs = differs | ~F.col(m).eqNullSafe(F.col("_before")[m])
    return pairs.where(differs).select("file_date", *group, *[c for m in measures for c in (F.col("_before")[m].alias(f"{m}_before"),
                                                                                          F.col(m).alias(f"{m}_after"))])


# Builds the whole standings anew after every drop and compares neighbours.
STANDINGS_CHANGES_SQL = "WITH " + RACE_RESULTS_SOURCE_CTE + """
, drops AS (SELECT DISTINCT file_date AS d FROM results), held AS (
  SELECT d, s.*, rank() OVER (PARTITION BY d, race_id, driver_name ORDER BY file_date DESC) AS newest,
         min(file_date) OVER (PARTITION BY d, race_id, driver_name) AS first_drop
  FROM drops JOIN rr_src s ON s.file_date <= d WHERE driver_name IS NOT NULL
), copies AS (
  SELECT race_id, driver_name, file_date, count(*) AS n FROM rr_src GROUP BY ALL
), weighted AS (
  SELECT h.*, CASE WHEN h.file_date = h.first_drop THEN 1 ELSE c.n END AS n
  FROM held h JOIN copies c ON h.race_id = c.race_id AND h.driver_name = c.driver_name AND c.file_date = h.first_drop WHERE newest = 1
), totals AS (
  SELECT d, race_year, driver_name, driver_nationality, sum(n * points::DOUBLE) AS points,
         CAST(coalesce(sum(n) FILTER (WHERE position = 1), 0) AS BIGINT) AS wins
  FROM weighted GROUP BY d, race_year, driver_name, driver_nationality
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY d, race_year ORDER BY points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank FROM totals
), pairs AS (
  SELECT *, lag({'p': points, 'w': wins, 'r': rank}) OVER (PARTITION BY race_year, driver_name, driver_nationality ORDER BY d) AS b FROM ranked
)
SELECT d AS file_date, race_year, driver_name, driver_nationality, b.p AS points_before, points AS points_after,
       b.w AS wins_before, wins AS wins_after, b.r AS rank_before, rank AS rank_after
FROM pairs WHERE b IS NULL OR b.p IS DISTINCT FROM points OR b.w <> wins OR b.r <> rank"""
