"""Presentation tables: race results, season standings and the scored table.

Per-drop jobs (``refresh_*``) are what a scheduled run calls after ingesting a
drop: they read only the drop's rows and the seasons it touched, and merge
into partitions by season.  ``rebuild_*`` functions compute the same tables
for a whole range of drops in one pass, for backfills and catch-ups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score, truncated_int
from pitwall.operators.tables import MergeKeyError, Warehouse
from pitwall.plans.layout import (
    CALCULATED_RACE_RESULTS, CONSTRUCTOR_STANDINGS, DRIVER_STANDINGS, RACE_RESULTS,
    processed_specs,
)
from pitwall.plans.sql_common import RACE_RESULTS_CTE


def _clock(clock) -> Column:
    return F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")


# -- race results ---------------------------------------------------------------

def denormalise_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                        drivers: DataFrame, constructors: DataFrame, clock=None) -> DataFrame:
    """Processed results joined to race, circuit, driver and team (inner joins:
    a result lacking any of them is dropped) in the race_results columns."""
    r = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                     F.col("race_timestamp").alias("race_date"), "circuit_id")
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                             F.col("time").alias("race_time"), "points", "position", "file_date")
              .join(r, "race_id").join(c, "circuit_id").join(d, "driver_id")
              .join(t, "constructor_id"))
    return joined.withColumn("created_date", _clock(clock)).select(*RACE_RESULTS.columns)


def _dims(wh: Warehouse):
    specs = processed_specs(wh.race_bucket_width)
    return (wh.read(specs["races"]), wh.read(specs["circuits"]),
            wh.read(specs["drivers"]), wh.read(specs["constructors"]))


def refresh_race_results(wh: Warehouse, file_date: str, clock=None) -> None:
    """Upsert the drop's processed results into race_results by
    (race_id, driver_name): NULL names never match and are inserted; rows
    sharing a new key are all inserted, rows sharing an existing key fail
    the job before anything is written."""
    results = wh.read_drop(processed_specs(wh.race_bucket_width)["results"], file_date)
    src = denormalise_results(results, *_dims(wh), clock=clock)
    wh.upsert(RACE_RESULTS, src, null_safe=False, duplicates="fail_if_existing",
              drop_date=file_date)


def rebuild_race_results(results_by_drop: DataFrame, races: DataFrame, circuits: DataFrame,
                         drivers: DataFrame, constructors: DataFrame, clock=None) -> DataFrame:
    """race_results as left by refreshing every drop in date order.

    ``results_by_drop`` holds each drop's processed results as they stood when
    that drop was loaded (one row per race and driver per drop).  Per key:
    a key seen in one drop keeps all of that drop's rows; a key seen again
    later holds as many copies of its latest row as the first drop inserted.
    NULL names are inserted by every drop."""
    src = denormalise_results(results_by_drop, races, circuits, drivers, constructors, clock)
    keys = list(RACE_RESULTS.keys)
    named = src.where(F.col("driver_name").isNotNull())
    per_drop = named.groupBy(*keys, "file_date").agg(F.count(F.lit(1)).alias("_n"))
    span = per_drop.groupBy(*keys).agg(
        F.min("file_date").alias("_first"), F.max("file_date").alias("_last"),
        F.min_by("_n", "file_date").alias("_first_n"))
    clash = (per_drop.join(span, keys).where((F.col("file_date") > F.col("_first"))
                                             & (F.col("_n") > 1)).limit(1).collect())
    if clash:
        raise MergeKeyError(f"several rows match an existing race_results key: {clash[0].asDict()}")
    with_span = named.join(span, keys)
    once = with_span.where(F.col("_first") == F.col("_last"))
    again = (with_span.where((F.col("_first") < F.col("_last")) & (F.col("file_date") == F.col("_last")))
             .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_first_n").cast("int")))))
    unnamed = src.where(F.col("driver_name").isNull())
    cols = RACE_RESULTS.columns
    return once.select(*cols).unionByName(again.select(*cols)).unionByName(unnamed.select(*cols))


# -- standings --------------------------------------------------------------------

def season_standings(race_results: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Points, wins and rank per season and entity.

    Groups with a NULL first entity column are left out.  ``total_points`` is
    NULL when every point is NULL; ``rank`` orders by points then wins, both
    descending with NULLs last; ties share a rank and leave a gap."""
    entity = list(entity)
    grouped = (race_results.where(F.col(entity[0]).isNotNull())
               .groupBy("race_year", *entity)
               .agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                    F.count_if(F.col("position") == 1).alias("wins")))
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last(),
                                                 F.col("wins").desc_nulls_last())
    return grouped.withColumn("rank", F.rank().over(w))


DRIVER_STANDINGS_SQL = "WITH " + RACE_RESULTS_CTE + """
, g AS (
  SELECT race_year, driver_name, driver_nationality, sum(points::DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results_table WHERE driver_name IS NOT NULL
  GROUP BY race_year, driver_name, driver_nationality
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                                                         wins DESC NULLS LAST) AS INTEGER) AS rank
FROM g"""

CONSTRUCTOR_STANDINGS_SQL = "WITH " + RACE_RESULTS_CTE + """
, g AS (
  SELECT race_year, team, sum(points::DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results_table WHERE team IS NOT NULL GROUP BY race_year, team
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                                                         wins DESC NULLS LAST) AS INTEGER) AS rank
FROM g"""

AFFECTED_SEASONS_SQL = "WITH " + RACE_RESULTS_CTE + """
, d AS (SELECT max(file_date) AS fd FROM (
  SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
  UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))
SELECT DISTINCT race_year FROM race_results_table WHERE file_date = (SELECT fd FROM d)"""


def driver_standings_of(race_results: DataFrame) -> DataFrame:
    return season_standings(race_results, ["driver_name", "driver_nationality"]).select(
        *DRIVER_STANDINGS.columns)


def constructor_standings_of(race_results: DataFrame) -> DataFrame:
    return season_standings(race_results, ["team"]).select(*CONSTRUCTOR_STANDINGS.columns)


def affected_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Seasons holding race_results rows stamped with the drop: the only
    seasons whose standings a drop can change (late corrections included)."""
    return (race_results.where(F.col("file_date") == F.lit(file_date))
            .select("race_year").distinct())


def refresh_standings(wh: Warehouse, file_date: str, which: str) -> list[int]:
    """Recompute the standings of the seasons the drop touched, from all of
    their race_results rows, and upsert them by the whole group key (NULLs
    match NULLs).  Other seasons are neither read nor rewritten."""
    rr = wh.read(RACE_RESULTS)
    seasons = wh.drop_partitions(RACE_RESULTS, file_date)
    if seasons is None:
        seasons = [r.race_year for r in affected_seasons(rr, file_date).collect()]
    if not seasons:
        return []
    season = F.col("race_year")
    scope = rr.where(season.isin(seasons) | season.isNull() if None in seasons else season.isin(seasons))
    if which == "driver":
        spec, table = DRIVER_STANDINGS, driver_standings_of(scope)
    else:
        spec, table = CONSTRUCTOR_STANDINGS, constructor_standings_of(scope)
    # One row per group by construction; the touched partitions are the seasons.
    wh.upsert(spec, table, null_safe=True, duplicates="checked", parts=seasons)
    return seasons


# -- scored table -----------------------------------------------------------------

def scored_source(results: DataFrame, races: DataFrame, drivers: DataFrame,
                  constructors: DataFrame, cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes scored ``cutoff + 1 - position``; points are
    truncated to int.  Inner joins to driver, race and team."""
    top = results.where(F.col("position") <= cutoff).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    return (top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
            .join(races.select("race_id", "race_year"), "race_id")
            .join(constructors.select("constructor_id", F.col("name").alias("team_name")),
                  "constructor_id")
            .select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                    truncated_int(F.col("points")).alias("points"),
                    position_score(F.col("position"), cutoff).alias("calculated_points"),
                    "file_date"))


def refresh_scored(wh: Warehouse, file_date: str, clock=None) -> None:
    """Merge the drop's scored finishes by (race_id, driver_id): a match
    updates position, points, calculated_points and updated_date and keeps the
    rest; a new key is inserted with created_date and no updated_date.  The
    table accumulates across drops; nothing is removed."""
    specs = processed_specs(wh.race_bucket_width)
    results = wh.read_drop(specs["results"], file_date)
    src = scored_source(results, wh.read(specs["races"]), wh.read(specs["drivers"]),
                        wh.read(specs["constructors"])).drop("file_date")
    now = _clock(clock)
    wh.merge_selected(
        CALCULATED_RACE_RESULTS, src,
        update_cols=["position", "points", "calculated_points"],
        insert_values={"created_date": now, "updated_date": F.lit(None).cast("timestamp")},
        update_values={"updated_date": now},
        # A drop's processed results hold one row per race and driver.
        checked=True)


def rebuild_scored(results_by_drop: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame, clock=None) -> DataFrame:
    """The scored table as left by merging every drop in date order: per
    (race_id, driver_id) the descriptive columns of its first drop and the
    measures of its last; ``updated_date`` only for keys seen again."""
    src = scored_source(results_by_drop, races, drivers, constructors)
    keys = ["race_id", "driver_id"]
    first = F.struct("race_year", "team_name", "driver_name")
    last = F.struct("position", "points", "calculated_points")
    agg = src.groupBy(*keys).agg(
        F.min_by(first, "file_date").alias("_f"), F.max_by(last, "file_date").alias("_l"),
        F.count_distinct("file_date").alias("_drops"))
    now = _clock(clock)
    return agg.select(
        F.col("_f.race_year").alias("race_year"), F.col("_f.team_name").alias("team_name"),
        "driver_id", F.col("_f.driver_name").alias("driver_name"), "race_id",
        F.col("_l.position").alias("position"), F.col("_l.points").alias("points"),
        F.col("_l.calculated_points").alias("calculated_points"),
        now.alias("created_date"),
        F.when(F.col("_drops") > 1, now).otherwise(F.lit(None).cast("timestamp")).alias("updated_date"))


def refresh_presentation(wh: Warehouse, file_date: str, clock=None) -> None:
    """All presentation steps for one ingested drop, in dependency order."""
    refresh_race_results(wh, file_date, clock)
    refresh_standings(wh, file_date, "driver")
    refresh_standings(wh, file_date, "constructor")
    refresh_scored(wh, file_date, clock)
