"""Learned models of finishing position and retirement risk (Spark ML).

Features use only what was known before the race: grid and qualifying for
the race itself, and driver, team and circuit history from earlier seasons.
Models are trained on earlier seasons and scored on the held-out latest
seasons, so the reported error is out of sample.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.versions import current_qualifying, current_results, with_race


def _prior_season_rate(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per (key, year): the mean of ``value`` over all earlier seasons."""
    per = df.groupBy(key, "year").agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(key).orderBy("year")
         .rowsBetween(Window.unboundedPreceding, -1))
    return per.select(key, "year", (F.sum("_s").over(w) / F.sum("_n").over(w)).alias(name))


def _starts(results: DataFrame, races: DataFrame) -> DataFrame:
    cur = current_results(results, ["raceId", "driverId", "constructorId", "grid", "position",
                                    "positionOrder", "positionText", "points"])
    return with_race(cur, races, ["year", "circuitId"])


def finish_position_model(results: DataFrame, qualifying: DataFrame, races: DataFrame,
                          holdout_seasons: int = 3) -> DataFrame:
    """Predict positionOrder from grid, qualifying position and prior driver
    and team form; return held-out starts with actual and predicted order."""
    s = _starts(results, races).where(F.col("positionOrder").isNotNull())
    q = current_qualifying(qualifying, ["qualifyId", "raceId", "driverId", "position"])
    qpos = (q.where(F.col("position").isNotNull()).groupBy("raceId", "driverId")
            .agg(F.min_by("position", "qualifyId").alias("quali_position")))
    s = s.join(qpos, ["raceId", "driverId"], "left")
    s = s.withColumn("_po", F.col("positionOrder").cast("double"))
    drv = _prior_season_rate(s, "driverId", "_po", "driver_form")
    team = _prior_season_rate(s.where(F.col("constructorId").isNotNull()), "constructorId", "_po",
                              "team_form")
    feats = (s.join(drv, ["driverId", "year"], "left").join(team, ["constructorId", "year"], "left")
             .select("raceId", "driverId", "year", F.col("_po").alias("label"),
                     F.coalesce(F.col("grid").cast("double"), F.lit(0.0)).alias("grid_f"),
                     F.coalesce(F.col("quali_position").cast("double"), F.col("grid").cast("double"),
                                F.lit(25.0)).alias("quali_f"),
                     F.coalesce("driver_form", F.lit(12.0)).alias("driver_form"),
                     F.coalesce("team_form", F.lit(12.0)).alias("team_form")))
    last_year = feats.agg(F.max("year")).collect()[0][0]
    cut = last_year - holdout_seasons + 1
    assembler = VectorAssembler(inputCols=["grid_f", "quali_f", "driver_form", "team_form"],
                                outputCol="features")
    model = Pipeline(stages=[assembler, RandomForestRegressor(
        labelCol="label", featuresCol="features", numTrees=30, maxDepth=6, seed=7)]).fit(
        feats.where(F.col("year") < cut))
    scored = model.transform(feats.where(F.col("year") >= cut))
    return scored.select("raceId", "driverId", "year",
                         F.col("label").cast("int").alias("actual_position"),
                         F.col("prediction").alias("predicted_position"),
                         F.abs(F.col("prediction") - F.col("label")).alias("abs_error"))


def retirement_risk_model(results: DataFrame, races: DataFrame,
                          holdout_seasons: int = 3) -> DataFrame:
    """Probability that a start ends in retirement, from prior retirement rates
    of the team, the circuit and the driver and the season; trained on earlier
    seasons, every start is scored."""
    s = _starts(results, races).withColumn(
        "label", F.coalesce(F.col("positionText") == "R", F.lit(False)).cast("double"))
    team = _prior_season_rate(s.where(F.col("constructorId").isNotNull()), "constructorId",
                              "label", "team_rate")
    circ = _prior_season_rate(s.where(F.col("circuitId").isNotNull()), "circuitId", "label",
                              "circuit_rate")
    drv = _prior_season_rate(s, "driverId", "label", "driver_rate")
    overall = s.agg(F.avg("label")).collect()[0][0] or 0.0
    feats = (s.join(team, ["constructorId", "year"], "left")
             .join(circ, ["circuitId", "year"], "left").join(drv, ["driverId", "year"], "left")
             .select("raceId", "driverId", "year", "label",
                     F.coalesce("team_rate", F.lit(overall)).alias("team_rate"),
                     F.coalesce("circuit_rate", F.lit(overall)).alias("circuit_rate"),
                     F.coalesce("driver_rate", F.lit(overall)).alias("driver_rate"),
                     F.col("year").cast("double").alias("season")))
    last_year = feats.agg(F.max("year")).collect()[0][0]
    cut = last_year - holdout_seasons + 1
    assembler = VectorAssembler(inputCols=["team_rate", "circuit_rate", "driver_rate", "season"],
                                outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(
        labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)]).fit(
        feats.where(F.col("year") < cut))
    scored = model.transform(feats)
    from pyspark.ml.functions import vector_to_array
    return scored.select("raceId", "driverId", "year",
                         F.col("label").cast("boolean").alias("retired"),
                         vector_to_array("probability")[1].alias("retirement_probability"),
                         (F.col("year") >= cut).alias("held_out"))
