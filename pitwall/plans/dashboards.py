"""Reports for dashboards: subtotals at every level, missing values by delivery, and lap profiles from stored summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.tables import TableSpec, Warehouse
from pitwall.operators.versions import current_results
from pitwall.plans.sql_common import CURRENT_RACED_CTE
from pitwall.sources.schemas import FACTS, SNAPSHOTS, archive_schema, columns


def points_subtotals(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Entries, drivers, wins and points by every combination of season, team and driver nationality, down to the grand total.

    The by_ columns say what a row is grouped by, which tells a subtotal from a group whose value is unknown. Results are added up
    per driver first, so only that much smaller table is multiplied by the eight groupings."""
    groups = {"year": "by_year", "constructorId": "by_team", "nationality": "by_nationality"}
    per_driver = (current_results(results, ["raceId", "driverId", "constructorId", "position", "points"])
                  .join(races.select("raceId", "year"), "raceId").join(drivers.select("driverId", "nationality"), "driverId", "left")
                  .groupBy(*groups, "driverId")
                  .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position") == 1).alias("wins"),
                       F.sum(F.col("points").cast("double")).alias("points")))
    return (per_driver.cube(*groups)
            .agg(*[(F.grouping(c) == 0).alias(flag) for c, flag in groups.items()], F.sum("entries").alias("entries"),
                 F.count_distinct("driverId").alias("drivers"), F.sum("wins").alias("wins"), F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
            .select(*groups.values(), *groups, "entries", "drivers", "wins", "points"))


POINTS_SUBTOTALS_SQL = "WITH " + CURRENT_RACED_CTE + """
, x AS (SELECT r.*, d.nationality FROM raced r LEFT JOIN drivers d ON r.driverId = d.driverId)
SELECT grouping(year) = 0 AS by_year, grouping(constructorId) = 0 AS by_team, grouping(nationality) = 0 AS by_nationality,
       year, constructorId, nationality, count(*) AS entries, count(DISTINCT driverId) AS drivers,
       count(*) FILTER (WHERE position = 1) AS wins, coalesce(sum(points::DOUBLE), 0) AS points
FROM x GROUP BY CUBE (year, constructorId, nationality)"""


# -- missing values ------------------------------------------------------------------------------

PLACEHOLDER = "\\N"  # what the source writes for "unknown"


def leaf_columns(dataset: str) -> list[tuple[str, str]]:
    """Name and type of each column of a raw table, with the fields of structs as columns of their own."""
    out = []
    for field in archive_schema(dataset).fields:
        inner = getattr(field.dataType, "fields", None)
        out += [(f"{field.name}.{f.name}", f.dataType.typeName()) for f in inner] if inner else [(field.name, field.dataType.typeName())]
    return [(name, kind) for name, kind in out if name != "file_date"]


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls and placeholders (blank text, or the source's mark for "unknown") per column and drop of every raw table.

    Each table is read once and summed up to one row per drop, which is then turned into a row per column."""
    def measure(name: str, kind: str) -> Column:
        text = F.trim(F.col(name)).isin("", PLACEHOLDER) if kind == "string" else F.lit(False)
        return F.struct(F.lit(name).alias("column_name"), F.count_if(F.col(name).isNull()).alias("nulls"), F.count_if(text).alias("placeholders"))

    def table(dataset: str) -> DataFrame:
        measures = [F.count(F.lit(1)).alias("rows"), F.array(*[measure(*c) for c in leaf_columns(dataset)]).alias("_columns")]
        df = tables[dataset]
        per_drop = (df.groupBy("file_date").agg(*measures) if dataset in FACTS
                    else df.agg(*measures).withColumn("file_date", F.lit(None).cast("string")))
        return (per_drop.select("file_date", "rows", F.explode("_columns").alias("_c"))
                .select(F.lit(dataset).alias("table_name"), "_c.column_name", "file_date", "rows", "_c.nulls", "_c.placeholders"))

    return reduce(DataFrame.unionByName, [table(d) for d in SNAPSHOTS + FACTS])


def _missing_values_sql() -> str:
    def column(dataset: str, name: str, kind: str) -> str:
        text = f"count(*) FILTER (WHERE trim({name}) IN ('', '\\N'))" if kind == "string" else "0"
        drop, group = ("file_date", " GROUP BY file_date") if dataset in FACTS else ("NULL", "")
        return (f"SELECT '{dataset}' AS table_name, '{name}' AS column_name, {drop} AS file_date, count(*) AS rows, "
                f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, {text} AS placeholders FROM {dataset}{group}")
    return " UNION ALL ".join(column(d, *c) for d in SNAPSHOTS + FACTS for c in leaf_columns(d))


MISSING_VALUES_SQL = _missing_values_sql()


# -- lap profiles --------------------------------------------------------------------------------

LAP_SUMMARIES = TableSpec("lap_summaries", "presentation", columns(
    "circuitId BIGINT, laps BIGINT, drivers BINARY, times BINARY, file_date STRING"), partition_by="file_date")
DRIVER_BITS = 14  # 16,384 registers: a standard error of 0.8 %
TIME_SIZE = 1600  # keeps ranks within 0.25 % at 99 % confidence


def summarise_laps(wh: Warehouse, lap_times: DataFrame, races: DataFrame) -> None:
    """Store one small summary per circuit of each drop in ``lap_times``: its laps, a sketch of who drove them, and one of their
    times. A drop that comes again replaces its own summaries; those of other drops are neither read nor written."""
    laps = (lap_times.where(F.col("driverId").isNotNull() & F.col("lap").isNotNull() & F.col("milliseconds").isNotNull())
            .groupBy("file_date", "raceId", "driverId", "lap").agg(F.max("milliseconds").cast("bigint").alias("ms")))
    summaries = (laps.join(races.select("raceId", "circuitId"), "raceId").groupBy("file_date", "circuitId")
                 .agg(F.count(F.lit(1)).alias("laps"), F.hll_sketch_agg("driverId", DRIVER_BITS).alias("drivers"),
                      F.kll_sketch_agg_bigint("ms", TIME_SIZE).alias("times")))
    wh.replace_partitions(LAP_SUMMARIES, summaries)


def circuit_lap_profiles(wh: Warehouse) -> DataFrame:
    """Laps, drivers and lap-time percentiles per circuit over all drops, from the stored summaries alone."""
    merged = wh.read(LAP_SUMMARIES).groupBy("circuitId").agg(
        F.sum("laps").alias("laps"), F.hll_union_agg("drivers").alias("_d"), F.kll_merge_agg_bigint("times").alias("_t"))
    ms = lambda share: F.kll_sketch_get_quantile_bigint("_t", F.lit(share)).cast("double")
    return merged.select("circuitId", "laps", F.hll_sketch_estimate("_d").cast("double").alias("drivers_estimate"),
                         ms(0.1).alias("p10_ms"), ms(0.5).alias("median_ms"), ms(0.9).alias("p90_ms"))
