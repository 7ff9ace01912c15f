"""Season and career statistics over the current results.

Per-driver sequences (streaks, stints, rolling form) use
:mod:`pitwall.operators.running`, which splits every driver's career into
seasons so that a driver who starts nearly every race never lands in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import duration_ms, scale_points
from pitwall.operators.running import running_sum, sequence_number, trailing_mean
from pitwall.operators.versions import current_results, with_race
from pitwall.plans.sql_common import CURRENT_RACED_CTE

# The default points scale for positions 1-10 of a what-if table.
DEFAULT_SCALE = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]


def raced_results(results: DataFrame, races: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current results whose race exists, with its year, date and circuit."""
    cur = current_results(results, list(columns))
    return with_race(cur, races, ["year", "date", "circuitId"])


# Races are ordered by date, then raceId; a race with no date sorts last.
def race_order() -> list[Column]:
    return [F.col("date").asc_nulls_last(), F.col("raceId").asc()]


def race_key() -> Column:
    """The race order as one comparable struct (undated races last)."""
    return F.struct(F.col("date").isNull().alias("_undated"), F.col("date"), F.col("raceId"))


def _season_chunk(df: DataFrame) -> DataFrame:
    # Calendar year of the race date, monotone with the race order; undated
    # races form the last chunk.
    return df.withColumn("_chunk", F.coalesce(F.year("date"), F.lit(1 << 30)))


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's running points total through every season."""
    cur = raced_results(results, races, ["raceId", "driverId", "points"])
    cur = cur.withColumn("round_points", F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
    w = (Window.partitionBy("year", "driverId").orderBy(*race_order())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cur.select("year", "raceId", "driverId", "round_points",
                      F.sum("round_points").over(w).alias("cumulative_points"))


CHAMPIONSHIP_PROGRESSION_SQL = "WITH " + CURRENT_RACED_CTE + """
SELECT year, raceId, driverId, coalesce(points, 0)::DOUBLE AS round_points,
       sum(coalesce(points, 0)::DOUBLE) OVER (PARTITION BY year, driverId ORDER BY date, raceId
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM raced"""


def constructor_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's running points total through every season."""
    cur = raced_results(results, races, ["raceId", "driverId", "constructorId", "points"])
    per_race = (cur.where(F.col("constructorId").isNotNull())
                .groupBy("year", "date", "raceId", "constructorId")
                .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("race_points")))
    w = (Window.partitionBy("year", "constructorId").orderBy(*race_order())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.select("year", "raceId", "constructorId", "race_points",
                           F.sum("race_points").over(w).alias("cumulative_points"))


CONSTRUCTOR_PROGRESSION_SQL = "WITH " + CURRENT_RACED_CTE + """
, pr AS (
  SELECT year, date, raceId, constructorId, sum(coalesce(points, 0)::DOUBLE) AS race_points
  FROM raced WHERE constructorId IS NOT NULL GROUP BY year, date, raceId, constructorId
)
SELECT year, raceId, constructorId, race_points,
       sum(race_points) OVER (PARTITION BY year, constructorId ORDER BY date, raceId
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM pr"""


def circuit_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Races held, distinct winners and the most successful driver per circuit."""
    held = races.groupBy("circuitId").agg(F.count(F.lit(1)).alias("races"))
    wins = (raced_results(results, races, ["raceId", "driverId", "position"])
            .where(F.col("position") == 1)
            .groupBy("circuitId", "driverId").agg(F.count(F.lit(1)).alias("_w")))
    top = wins.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("winners"),
        F.max_by(F.struct("driverId", "_w"), F.struct(F.col("_w"), -F.col("driverId"))).alias("_t"))
    j = held.join(top, held["circuitId"].eqNullSafe(top["circuitId"]), "left").select(
        held["circuitId"], "races", "winners", "_t")
    return j.select("circuitId", "races",
                    F.coalesce("winners", F.lit(0)).cast("bigint").alias("winners"),
                    F.col("_t.driverId").alias("top_driver"),
                    F.coalesce(F.col("_t._w"), F.lit(0)).cast("bigint").alias("top_wins"))


CIRCUIT_WINNERS_SQL = "WITH " + CURRENT_RACED_CTE + """
, held AS (SELECT circuitId, count(*) AS races FROM races GROUP BY circuitId),
w AS (SELECT circuitId, driverId, count(*) AS n FROM raced WHERE position = 1 GROUP BY circuitId, driverId),
t AS (SELECT circuitId, count(*) AS winners, arg_max({'d': driverId}, (n, -driverId)).d AS top_driver,
             max(n) AS top_wins FROM w GROUP BY circuitId)
SELECT h.circuitId, h.races, CAST(coalesce(t.winners, 0) AS BIGINT) AS winners, t.top_driver,
       CAST(coalesce(t.top_wins, 0) AS BIGINT) AS top_wins
FROM held h LEFT JOIN t ON h.circuitId IS NOT DISTINCT FROM t.circuitId"""


def driver_career_stats(results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points and seasons per driver."""
    cur = raced_results(results, races, ["raceId", "driverId", "position", "points"])
    return cur.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
        F.count_distinct("year").alias("seasons"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))


DRIVER_CAREER_STATS_SQL = "WITH " + CURRENT_RACED_CTE + """
SELECT driverId, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       coalesce(sum(points::DOUBLE), 0) AS points, count(DISTINCT year) AS seasons,
       min(year) AS first_year, max(year) AS last_year
FROM raced GROUP BY driverId"""


def nationality_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers, starts, wins and points per season and driver nationality."""
    cur = raced_results(results, races, ["raceId", "driverId", "position", "points"])
    j = cur.join(drivers.select("driverId", "nationality"), "driverId")
    return j.groupBy("year", "nationality").agg(
        F.count_distinct("driverId").alias("drivers"), F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"))


NATIONALITY_SUMMARY_SQL = "WITH " + CURRENT_RACED_CTE + """
SELECT r.year, d.nationality, count(DISTINCT r.driverId) AS drivers, count(*) AS starts,
       count(*) FILTER (WHERE r.position = 1) AS wins, coalesce(sum(r.points::DOUBLE), 0) AS points
FROM raced r JOIN drivers d ON r.driverId = d.driverId GROUP BY r.year, d.nationality"""


def pole_conversion(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit: races with exactly one pole sitter and how many the pole sitter won."""
    cur = raced_results(results, races, ["raceId", "driverId", "grid", "position"])
    poles = (cur.where(F.col("grid") == 1).groupBy("circuitId", "raceId")
             .agg(F.count(F.lit(1)).alias("_n"), F.max("position").alias("_pos"))
             .where(F.col("_n") == 1))
    return (poles.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("races"), F.count_if(F.col("_pos") == 1).alias("pole_wins"))
        .withColumn("rate", F.col("pole_wins") / F.col("races")))


POLE_CONVERSION_SQL = "WITH " + CURRENT_RACED_CTE + """
, p AS (SELECT circuitId, raceId, count(*) AS n, max(position) AS pos
        FROM raced WHERE grid = 1 GROUP BY circuitId, raceId HAVING count(*) = 1)
SELECT circuitId, count(*) AS races, count(*) FILTER (WHERE pos = 1) AS pole_wins,
       (count(*) FILTER (WHERE pos = 1))::DOUBLE / count(*) AS rate
FROM p GROUP BY circuitId"""


def retirement_rates(results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, classified finishes and retirements per season and team."""
    cur = raced_results(results, races, ["raceId", "driverId", "constructorId", "position",
                                         "positionText"])
    return (cur.groupBy("year", "constructorId").agg(
        F.count(F.lit(1)).alias("starts"), F.count("position").alias("classified"),
        F.count_if(F.col("positionText") == "R").alias("retired"))
        .withColumn("retirement_rate", F.col("retired") / F.col("starts")))


RETIREMENT_RATES_SQL = "WITH " + CURRENT_RACED_CTE + """
SELECT year, constructorId, count(*) AS starts, count(position) AS classified,
       count(*) FILTER (WHERE positionText = 'R') AS retired,
       (count(*) FILTER (WHERE positionText = 'R'))::DOUBLE / count(*) AS retirement_rate
FROM raced GROUP BY year, constructorId"""


def rescored_standings(results: DataFrame, races: DataFrame,
                       scale: Sequence[int] = DEFAULT_SCALE) -> DataFrame:
    """Season standings under one points scale applied to every season."""
    cur = raced_results(results, races, ["raceId", "driverId", "position", "points"])
    g = cur.groupBy("year", "driverId").agg(
        F.sum(scale_points(F.col("position"), list(scale))).alias("rescored_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("actual_points"))
    w = Window.partitionBy("year").orderBy(F.col("rescored_points").desc(), F.col("wins").desc())
    return g.withColumn("rank", F.rank().over(w))


RESCORED_STANDINGS_SQL = "WITH " + CURRENT_RACED_CTE + """
, g AS (
  SELECT year, driverId,
         CAST(sum(CASE WHEN position BETWEEN 1 AND 10
                       THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END) AS BIGINT)
           AS rescored_points,
         count(*) FILTER (WHERE position = 1) AS wins,
         coalesce(sum(points::DOUBLE), 0) AS actual_points
  FROM raced GROUP BY year, driverId
)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY rescored_points DESC, wins DESC) AS INTEGER)
  AS rank FROM g"""


def season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Races, starters, winners and the points champion per season."""
    cur = raced_results(results, races, ["raceId", "driverId", "position", "points"])
    per_driver = cur.groupBy("year", "driverId").agg(
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("_pts"),
        F.count_if(F.col("position") == 1).alias("_wins"))
    champ = per_driver.groupBy("year").agg(
        F.max_by(F.struct("driverId", "_pts"),
                 F.struct("_pts", "_wins", (-F.col("driverId")).alias("_neg"))).alias("_c"),
        F.count_if(F.col("_wins") > 0).alias("winners"),
        F.count(F.lit(1)).alias("drivers"))
    season = cur.groupBy("year").agg(F.count_distinct("raceId").alias("races"))
    return season.join(champ, "year").select(
        "year", "races", "drivers", "winners", F.col("_c.driverId").alias("champion"),
        F.col("_c._pts").alias("champion_points"))


SEASON_SUMMARY_SQL = "WITH " + CURRENT_RACED_CTE + """
, pd AS (SELECT year, driverId, coalesce(sum(points::DOUBLE), 0) AS pts,
                count(*) FILTER (WHERE position = 1) AS wins FROM raced GROUP BY year, driverId),
c AS (SELECT year, arg_max({'d': driverId}, (pts, wins, -driverId)).d AS champion, max(pts) AS champion_points,
             count(*) FILTER (WHERE wins > 0) AS winners, count(*) AS drivers FROM pd GROUP BY year),
s AS (SELECT year, count(DISTINCT raceId) AS races FROM raced GROUP BY year)
SELECT s.year, s.races, c.drivers, c.winners, c.champion, c.champion_points
FROM s JOIN c ON s.year = c.year"""


def _driver_sequence(results: DataFrame, races: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current results with ``seq``: 1-based position in the driver's career."""
    cur = _season_chunk(raced_results(results, races, ["raceId", "driverId", *columns]))
    return sequence_number(cur, ["driverId"], "_chunk", race_order(), "seq")


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per winning driver (earliest on ties).

    Consecutive wins share the number of non-wins before them, which a
    running sum gives without comparing neighbours."""
    seq = _season_chunk(raced_results(results, races, ["raceId", "driverId", "position"]))
    seq = seq.withColumn("_win", F.coalesce(F.col("position") == 1, F.lit(False)))
    seq = running_sum(seq, ["driverId"], "_chunk", race_order(),
                      F.when(F.col("_win"), 0).otherwise(1).cast("bigint"), "_losses")
    streaks = (seq.where("_win").groupBy("driverId", "_losses").agg(
        F.count(F.lit(1)).alias("_len"),
        F.min_by("raceId", race_key()).alias("_first"),
        F.max_by("raceId", race_key()).alias("_last")))
    best = streaks.groupBy("driverId").agg(F.max_by(
        F.struct("_len", "_first", "_last"),
        F.struct(F.col("_len"), (-F.col("_losses")).alias("_early"))).alias("b"))
    return best.select("driverId", F.col("b._len").alias("longest"),
                       F.col("b._first").alias("first_raceId"), F.col("b._last").alias("last_raceId"))


WIN_STREAKS_SQL = "WITH " + CURRENT_RACED_CTE + """
, s AS (
  SELECT *, coalesce(position = 1, false) AS win,
         sum(CASE WHEN coalesce(position = 1, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY driverId ORDER BY date, raceId
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS losses
  FROM raced
), k AS (
  SELECT driverId, losses, count(*) AS len, arg_min({'r': raceId}, (date IS NULL, date, raceId)).r AS f,
         arg_max({'r': raceId}, (date IS NULL, date, raceId)).r AS l
  FROM s WHERE win GROUP BY driverId, losses
)
SELECT driverId, max(len) AS longest, arg_max({'f': f}, (len, -losses)).f AS first_raceId,
       arg_max({'l': l}, (len, -losses)).l AS last_raceId
FROM k GROUP BY driverId"""


def driver_team_stints(results: DataFrame, races: DataFrame) -> DataFrame:
    """Maximal runs of consecutive starts with one team (NULL team is a value)."""
    return career_stints(results, races).drop("first_day", "last_day")


def career_stints(results: DataFrame, races: DataFrame) -> DataFrame:
    """Team stints with the first and the last day of their races."""
    seq = _driver_sequence(results, races, ["constructorId"])
    prev = seq.select("driverId", (F.col("seq") + 1).alias("seq"),
                      F.col("constructorId").alias("_prev"), F.lit(True).alias("_has_prev"))
    j = seq.join(prev, ["driverId", "seq"], "left")
    j = j.withColumn("_new", F.when(F.col("_has_prev").isNull(), 1)
                     .when(F.col("constructorId").eqNullSafe(F.col("_prev")), 0)
                     .otherwise(1).cast("bigint"))
    j = running_sum(j, ["driverId"], "_chunk", ["seq"], F.col("_new"), "_stint")
    return j.groupBy("driverId", "_stint").agg(
        F.first("constructorId").alias("constructorId"),
        F.min_by("raceId", "seq").alias("first_raceId"),
        F.max_by("raceId", "seq").alias("last_raceId"),
        F.count(F.lit(1)).alias("starts"),
        F.min("date").alias("first_day"), F.max("date").alias("last_day")).drop("_stint")


DRIVER_TEAM_STINTS_SQL = "WITH " + CURRENT_RACED_CTE + """
, o AS (
  SELECT *, CASE WHEN lag(raceId) OVER w IS NULL THEN 1
                 WHEN constructorId IS NOT DISTINCT FROM lag(constructorId) OVER w THEN 0
                 ELSE 1 END AS new_stint
  FROM raced WINDOW w AS (PARTITION BY driverId ORDER BY date, raceId)
), s AS (
  SELECT *, sum(new_stint) OVER (PARTITION BY driverId ORDER BY date, raceId
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint
  FROM o
)
SELECT driverId, any_value(constructorId) AS constructorId,
       arg_min({'r': raceId}, (date IS NULL, date, raceId)).r AS first_raceId,
       arg_max({'r': raceId}, (date IS NULL, date, raceId)).r AS last_raceId, count(*) AS starts
FROM s GROUP BY driverId, stint"""


def rolling_form(results: DataFrame, races: DataFrame, width: int = 10) -> DataFrame:
    """Mean points over each start and the driver's previous ``width - 1`` starts."""
    seq = _driver_sequence(results, races, ["points"])
    out = trailing_mean(seq, ["driverId"], "seq",
                        F.coalesce(F.col("points").cast("double"), F.lit(0.0)),
                        width, "form", "starts_in_window")
    return out.select("raceId", "driverId", "starts_in_window", "form")


ROLLING_FORM_SQL = "WITH " + CURRENT_RACED_CTE + """
SELECT raceId, driverId,
       CAST(count(*) OVER w AS INTEGER) AS starts_in_window,
       avg(coalesce(points, 0)::DOUBLE) OVER w AS form
FROM raced WINDOW w AS (PARTITION BY driverId ORDER BY date, raceId
                        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""


def approx_drivers_per_season(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers and teams per season (HyperLogLog++).

    Each task keeps a fixed-size sketch per season and only sketches are
    shuffled, so the cost does not grow with repeated rows."""
    r = results.select("raceId", "driverId", "constructorId").join(
        races.select("raceId", "year"), "raceId")
    return r.groupBy("year").agg(
        F.approx_count_distinct("driverId", rsd).cast("double").alias("drivers_estimate"),
        F.approx_count_distinct("constructorId", rsd).cast("double").alias("teams_estimate"))


def winning_margins(results: DataFrame, races: DataFrame) -> DataFrame:
    """Winner, runner-up and the winning margin of every race with a winner.

    The margin is the runner-up's gap text (``+12.345`` or ``+1:02.345``) in
    milliseconds; NULL when the runner-up was lapped, unknown or absent."""
    cur = raced_results(results, races, ["raceId", "driverId", "position", "positionOrder", "time"])
    order = F.struct(F.coalesce(F.col("positionOrder"), F.lit(1 << 30)).alias("_o"), F.col("driverId"))
    winners = (cur.where(F.col("position") == 1).groupBy("raceId", "year")
               .agg(F.min_by("driverId", order).alias("winner")))
    second = (cur.where(F.col("position") == 2).groupBy("raceId")
              .agg(F.min_by(F.struct("driverId", "time"), order).alias("_r")))
    gap = F.col("_r.time")
    margin = F.when(gap.startswith("+"), duration_ms(F.expr("substring(_r.time, 2)")))
    return (winners.join(second, "raceId", "left")
            .select("raceId", "year", "winner", F.col("_r.driverId").alias("runner_up"),
                    margin.alias("margin_ms")))


def _winning_margins_sql() -> str:
    from pitwall.plans.race_stats import _duration_sql
    return "WITH " + CURRENT_RACED_CTE + f"""
, w AS (SELECT raceId, year, arg_min(driverId, (coalesce(positionOrder, 1073741824), driverId))
               AS winner FROM raced WHERE position = 1 GROUP BY raceId, year),
s AS (SELECT raceId, arg_min({{'d': driverId, 't': time}},
                             (coalesce(positionOrder, 1073741824), driverId)) AS r
      FROM raced WHERE position = 2 GROUP BY raceId)
SELECT w.raceId, w.year, w.winner, s.r.d AS runner_up,
       CASE WHEN starts_with(s.r.t, '+') THEN {_duration_sql('substr(s.r.t, 2)')} END AS margin_ms
FROM w LEFT JOIN s ON w.raceId = s.raceId"""


WINNING_MARGINS_SQL = _winning_margins_sql()
