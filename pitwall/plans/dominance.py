"""Dominance, ranking and trend reports over the scored table.

The scored table holds one row per race and driver for top-ten finishes,
scored 10 down to 1 (see :mod:`pitwall.plans.presentation`).  These reports
aggregate it by driver name or team name; names are compared exactly, so
namesakes merge and a NULL name forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.ranking import global_rank
from pitwall.operators.tables import TableSpec, Warehouse
from pitwall.plans.layout import CALCULATED_RACE_RESULTS
from pitwall.plans.sql_common import SCORED_CTE
from pitwall.sources.schemas import columns

DRIVER_ERAS = ((2011, 2020), (2001, 2010))
# The default team eras overlap in 2011: the earlier one ends in 2011.
TEAM_ERAS = ((2011, 2020), (2001, 2011))


def _measures():
    return (F.count(F.lit(1)).alias("total_races"),
            F.sum(F.col("calculated_points").cast("bigint")).alias("total_points"),
            F.avg("calculated_points").alias("avg_points"))


def dominance(scored: DataFrame, entity: str, min_count: int) -> DataFrame:
    """Scored finishes, total and mean score per entity with at least
    ``min_count`` scored finishes, best mean first."""
    return (scored.groupBy(entity).agg(*_measures())
            .where(F.col("total_races") >= min_count)
            .orderBy(F.col("avg_points").desc()))


def dominance_by_era(spark: SparkSession, scored: DataFrame, entity: str,
                     eras: Sequence[tuple[int, int]], min_count: int) -> DataFrame:
    """:func:`dominance` inside each inclusive year range; the minimum applies
    within the era.  The era list is a parameter of a few rows, so joining it
    by broadcast is bounded by construction."""
    era_df = spark.createDataFrame([(int(a), int(b)) for a, b in eras],
                                   "era_start INT, era_end INT")
    j = scored.join(F.broadcast(era_df),
                    F.col("race_year").between(F.col("era_start"), F.col("era_end")))
    return (j.groupBy("era_start", "era_end", entity).agg(*_measures())
            .where(F.col("total_races") >= min_count))


def ranking(scored: DataFrame, entity: str, min_count: int, rank_col: str) -> DataFrame:
    """:func:`dominance` plus a rank by mean score (ties share a rank),
    computed across tasks rather than in a single window partition."""
    agg = scored.groupBy(entity).agg(*_measures()).where(F.col("total_races") >= min_count)
    return global_rank(agg, F.col("avg_points").desc(), rank_col)


def top_by_year(scored: DataFrame, entity: str, min_count: int, k: int, rank_col: str) -> DataFrame:
    """Yearly measures of the entities ranked k or better (all ties at k kept);
    a NULL name never enters the top set."""
    top = (ranking(scored, entity, min_count, rank_col)
           .where((F.col(rank_col) <= k) & F.col(entity).isNotNull()).select(entity))
    return (scored.join(top, entity, "left_semi")
            .groupBy("race_year", entity).agg(*_measures())
            .orderBy("race_year", F.col("avg_points").desc()))


def scored_row_count(scored: DataFrame) -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("rows"))


def _dom_sql(entity: str, min_count: int) -> str:
    return "WITH " + SCORED_CTE + f"""
SELECT {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored_table GROUP BY {entity} HAVING count(*) >= {min_count}"""


def _era_sql(entity: str, eras, min_count: int) -> str:
    values = ", ".join(f"({a}, {b})" for a, b in eras)
    return "WITH " + SCORED_CTE + f"""
, eras(era_start, era_end) AS (VALUES {values})
SELECT era_start, era_end, {entity}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM scored_table JOIN eras ON race_year BETWEEN era_start AND era_end
GROUP BY era_start, era_end, {entity} HAVING count(*) >= {min_count}"""


def _rank_sql(entity: str, min_count: int, rank_col: str) -> str:
    return "WITH " + SCORED_CTE + f"""
, d AS (SELECT {entity}, count(*) AS total_races,
               CAST(sum(calculated_points) AS BIGINT) AS total_points,
               avg(calculated_points) AS avg_points
        FROM scored_table GROUP BY {entity} HAVING count(*) >= {min_count})
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_col} FROM d"""


def _top_sql(entity: str, min_count: int, k: int) -> str:
    return "WITH " + SCORED_CTE + f"""
, d AS (SELECT {entity}, avg(calculated_points) AS a FROM scored_table
        GROUP BY {entity} HAVING count(*) >= {min_count}),
r AS (SELECT {entity}, rank() OVER (ORDER BY a DESC) AS rk FROM d)
SELECT race_year, {entity}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM scored_table WHERE {entity} IN (SELECT {entity} FROM r WHERE rk <= {k} AND {entity} IS NOT NULL)
GROUP BY race_year, {entity}"""


DOMINANT_DRIVERS_SQL = _dom_sql("driver_name", 50)
DOMINANT_TEAMS_SQL = _dom_sql("team_name", 100)
DOMINANT_DRIVERS_ERA_SQL = _era_sql("driver_name", DRIVER_ERAS, 50)
DOMINANT_TEAMS_ERA_SQL = _era_sql("team_name", TEAM_ERAS, 100)
DRIVER_RANKING_SQL = _rank_sql("driver_name", 50, "driver_rank")
TEAM_RANKING_SQL = _rank_sql("team_name", 100, "team_rank")
TOP_DRIVERS_BY_YEAR_SQL = _top_sql("driver_name", 50, 10)
TOP_TEAMS_BY_YEAR_SQL = _top_sql("team_name", 100, 5)
SCORED_ROW_COUNT_SQL = "WITH " + SCORED_CTE + " SELECT count(*) AS rows FROM scored_table"


def dominance_by_decade(scored: DataFrame, entity: str, min_count: int) -> DataFrame:
    """:func:`dominance` inside each calendar decade (1980-1989, ...), the
    minimum applied within the decade: how dominance shifts over time."""
    start = (F.floor(F.col("race_year") / 10) * 10).cast("int")
    return (scored.withColumn("decade_start", start)
            .groupBy("decade_start", entity).agg(*_measures())
            .where(F.col("total_races") >= min_count)
            .select("decade_start", (F.col("decade_start") + 9).alias("decade_end"), entity,
                    "total_races", "total_points", "avg_points"))


DOMINANT_DRIVERS_BY_DECADE_SQL = "WITH " + SCORED_CTE + """
SELECT CAST(floor(race_year / 10) * 10 AS INTEGER) AS decade_start,
       CAST(floor(race_year / 10) * 10 + 9 AS INTEGER) AS decade_end, driver_name,
       count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored_table GROUP BY 1, 2, driver_name HAVING count(*) >= 25"""


# -- stored reports ------------------------------------------------------------------------------

REPORT_COLUMNS = "race_year INT, name STRING, total_races BIGINT, total_points BIGINT, avg_points DOUBLE, rank INT"
# The yearly trend of each ranking, with the least number of scored finishes and the last rank that the trend shows.
REPORTS = {"driver_name": ("driver_ranking", "top_drivers_by_year", 50, 10), "team_name": ("team_ranking", "top_teams_by_year", 100, 5)}


def report_spec(name: str) -> TableSpec:
    return TableSpec(name, "presentation", columns(REPORT_COLUMNS))


def publish_reports(wh: Warehouse) -> DataFrame:
    """Refresh the stored rankings and yearly trends of drivers and teams from the stored scored table alone, and return them all.
    Each report replaces its table whole, also when nobody qualifies."""
    scored, out = wh.read(CALCULATED_RACE_RESULTS), []
    for entity, (all_time, by_year, least, last) in REPORTS.items():
        ranked = ranking(scored, entity, least, "rank").withColumnRenamed(entity, "name").withColumn("race_year", F.lit(None).cast("int"))
        wh.overwrite(report_spec(all_time), ranked)
        top = wh.read(report_spec(all_time)).where((F.col("rank") <= last) & F.col("name").isNotNull()).select("name", "rank")
        yearly = (scored.withColumnRenamed(entity, "name").join(top, "name").groupBy("race_year", "name", "rank").agg(*_measures()))
        wh.overwrite(report_spec(by_year), yearly)
        out += [wh.read(report_spec(r)).select(F.lit(r).alias("report"), "*") for r in (all_time, by_year)]
    return reduce(DataFrame.unionByName, out)


def _published_sql() -> str:
    parts = []
    for entity, (all_time, by_year, least, last) in REPORTS.items():
        ranked = (f"SELECT {entity} AS name, count(*) AS n, CAST(sum(calculated_points) AS BIGINT) AS p, avg(calculated_points) AS a, "
                  f"CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS r FROM scored_table GROUP BY {entity} HAVING count(*) >= {least}")
        parts += [f"SELECT '{all_time}' AS report, NULL::INTEGER AS race_year, name, n AS total_races, p AS total_points, a AS avg_points, r AS rank FROM ({ranked})",
                  f"SELECT '{by_year}', race_year, name, count(*), CAST(sum(calculated_points) AS BIGINT), avg(calculated_points), any_value(r) "
                  f"FROM scored_table s JOIN ({ranked}) k ON s.{entity} = k.name WHERE r <= {last} GROUP BY race_year, name"]
    return "WITH " + SCORED_CTE + " " + " UNION ALL ".join(parts)


PUBLISHED_REPORTS_SQL = _published_sql()
