"""Driver communities, Elo ratings, title clinches and learned models."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components
from pitwall.operators.versions import current_results, with_race

# The per-season pandas functions below ship to Python workers by value, so
# executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def teammate_components(results: DataFrame) -> DataFrame:
    """Communities of drivers linked by sharing a team in a race.

    Each (race, team) group links its drivers to the group's lowest id (a
    star), which connects the same drivers as every pair would, with one
    edge per driver instead of one per pair."""
    cur = current_results(results, ["raceId", "driverId", "constructorId"])
    nodes = cur.select(F.col("driverId").alias("id")).distinct()
    grouped = cur.where(F.col("constructorId").isNotNull())
    hub = grouped.groupBy("raceId", "constructorId").agg(F.min("driverId").alias("dst"))
    edges = (grouped.join(hub, ["raceId", "constructorId"])
             .select(F.col("driverId").alias("src"), "dst").distinct())
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("driverId"), "component", "size")


# -- Elo --------------------------------------------------------------------------------------

ELO_START = 1500.0
ELO_K = 32.0

ELO_OUT = "driverId BIGINT, rating DOUBLE, races BIGINT"


def _elo_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one season's races in order, starting from the carried ratings."""
    ratings = dict(zip(pdf["driverId"], pdf["rating_in"]))
    counts = {d: 0 for d in ratings}
    for _, race in pdf.sort_values(["_undated", "date", "raceId"]).groupby(
            ["_undated", "date", "raceId"], sort=False, dropna=False):
        n = len(race)
        if n < 2:
            for d in race["driverId"]:
                counts[d] += 1
            continue
        ids = race["driverId"].to_numpy()
        po = race["positionOrder"].to_numpy(dtype="float64")
        r = np.array([ratings[d] for d in ids])
        known = ~np.isnan(po)
        both = known[:, None] & known[None, :]
        score = np.where(both, np.where(po[:, None] < po[None, :], 1.0,
                                        np.where(po[:, None] > po[None, :], 0.0, 0.5)), 0.5)
        expected = 1.0 / (1.0 + 10.0 ** ((r[None, :] - r[:, None]) / 400.0))
        np.fill_diagonal(score, 0.0)
        np.fill_diagonal(expected, 0.0)
        delta = ELO_K / (n - 1) * (score - expected).sum(axis=1)
        for d, new in zip(ids, r + delta):
            ratings[d] = float(new)
            counts[d] += 1
    return pd.DataFrame({"driverId": list(ratings), "rating": [ratings[d] for d in ratings],
                         "races": [counts[d] for d in ratings]})


def driver_elo_ratings(spark: SparkSession, results: DataFrame, races: DataFrame,
                       work_dir: str | None = None, races_per_step: int | None = None) -> DataFrame:
    """Elo ratings from replaying every race in date order.

    Exact Elo is a sequential recurrence: each race uses the ratings left by
    the one before.  The replay therefore runs as a sequence of steps, by
    default one season each (``races_per_step`` cuts seasons into smaller
    steps, trading task memory for more steps).  A step's races run in one
    task; between steps only the ratings table (one row per driver) is
    carried, checkpointed to cut lineage.  The current results are computed
    once and written under ``work_dir`` (default: the shared checkpoint
    folder) partitioned by step, so each step reads only its directory."""
    import uuid

    from pitwall.session import shared_dir
    cur = with_race(current_results(results, ["raceId", "driverId", "positionOrder"]),
                    races, ["year", "date"])
    cur = cur.withColumn("_undated", F.col("date").isNull()).withColumn(
        "_season", F.coalesce(F.year("date"), F.lit(1 << 30)))
    if races_per_step:
        # Race order within each season, from the distinct races only.
        order = Window.partitionBy("_season").orderBy(F.col("date").asc_nulls_last(), "raceId")
        steps = (cur.select("raceId", "_season", "date").distinct()
                 .withColumn("_i", F.row_number().over(order) - 1)
                 .select("raceId", (F.col("_season").cast("bigint") * 1_000_000
                                    + F.floor(F.col("_i") / races_per_step)).alias("_step")))
        cur = cur.join(steps, "raceId")
    else:
        cur = cur.withColumn("_step", F.col("_season").cast("bigint"))
    staged = f"{work_dir or shared_dir(spark)}/elo-input-{uuid.uuid4().hex[:12]}"
    cur.hint("rebalance", "_step").write.partitionBy("_step").parquet(staged)
    cur = spark.read.parquet(staged)
    step_ids = sorted(r._step for r in cur.select("_step").distinct().collect())
    ratings = spark.createDataFrame([], ELO_OUT)
    for step in step_ids:
        part = cur.where(F.col("_step") == step)
        carried = ratings.select("driverId", F.col("rating").alias("rating_in"))
        inp = (part.join(carried, "driverId", "left")
               .withColumn("rating_in", F.coalesce("rating_in", F.lit(ELO_START)))
               .select("raceId", "driverId", "positionOrder", "date", "_undated", "rating_in",
                       "_step"))
        step_out = inp.groupBy("_step").applyInPandas(_elo_season, ELO_OUT)
        old = ratings.withColumn("_new", F.lit(False))
        merged = (old.unionByName(step_out.withColumn("_new", F.lit(True)))
                  .groupBy("driverId").agg(F.max_by("rating", "_new").alias("rating"),
                                           F.sum("races").cast("bigint").alias("races")))
        ratings = merged.checkpoint(eager=True)
    return ratings


# -- title clinch -----------------------------------------------------------------------------

def title_clinch_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the first race after which the leader's margin exceeds what
    the remaining races could give anyone (the season's largest single-race
    haul per remaining race).  Seasons ending in a tie have no row.

    Whoever can't be caught any more ends the season as champion, so only the
    champion's running total is held against the best of all others."""
    cur = with_race(current_results(results, ["raceId", "driverId", "points"]), races, ["year", "date", "round"])
    cur = cur.withColumn("points", F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
    in_order = [F.col("date").asc_nulls_last(), F.col("raceId")]
    so_far = Window.partitionBy("year", "driverId").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = cur.withColumn("total", F.sum("points").over(so_far))
    # One row per season.
    champions = (cur.groupBy("year", "driverId").agg(F.sum("points").alias("total"), F.max("points").alias("most"))
                 .groupBy(F.col("year").alias("_year")).agg(F.max_by("driverId", "total").alias("champion"), F.max("most").alias("max_points_per_race")))
    own = F.col("driverId") == F.col("champion")
    by_race = (totals.join(F.broadcast(champions), F.col("year").eqNullSafe(F.col("_year")))
               .groupBy("year", "raceId", "date", "round", "champion", "max_points_per_race")
               .agg(F.max(F.when(own, F.col("total"))).alias("own"), F.max(F.when(~own, F.col("total"))).alias("others")))
    # The calendar of a season: one row per race.
    season = Window.partitionBy("year").orderBy(*in_order)
    until = season.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = by_race.select(
        "year", "raceId", "round", F.col("champion").alias("driverId"),
        F.coalesce(F.max("own").over(until), F.lit(0.0)).alias("leader_points"),
        F.coalesce(F.max("others").over(until), F.lit(0.0)).alias("runner_up_points"),
        (F.count(F.lit(1)).over(Window.partitionBy("year")) - F.row_number().over(season)).cast("int").alias("races_remaining"),
        "max_points_per_race")
    decided = table.where(F.col("leader_points") - F.col("runner_up_points") > F.col("races_remaining") * F.col("max_points_per_race"))
    columns = [c for c in table.columns if c != "year"]
    first = decided.groupBy("year").agg(F.max_by(F.struct(*columns), "races_remaining").alias("_r"))
    return first.select("year", "_r.*")
