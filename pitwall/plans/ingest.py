"""Ingest jobs: raw drop -> processed tables.

Each dataset has a pure shaping function (raw columns -> processed columns,
lineage and audit time) and one of two load modes: snapshots replace the
whole table, facts are upserted by their natural key.  ``catch_up_facts``
applies a range of drops in one pass: applying upserts drop by drop leaves,
for every key, the row of the latest drop that carried it, so one
aggregation over all pending drops gives the same table with one write
instead of one per drop.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import (
    add_audit_time, add_lineage, display_name, start_timestamp,
)
from pitwall.operators.tables import TableSpec, Warehouse
from pitwall.operators.versions import lowest_per_key
from pitwall.plans.layout import QUARANTINE, RESULTS_WITHOUT_RACE, processed_specs
from pitwall.sources.schemas import FACTS, SNAPSHOTS

RENAMES = {
    "circuits": {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
                 "lng": "longitude", "alt": "altitude"},
    "races": {"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    "constructors": {"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    "drivers": {"driverId": "driver_id", "driverRef": "driver_ref"},
    "results": {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
                "constructorId": "constructor_id", "positionText": "position_text",
                "positionOrder": "position_order", "fastestLap": "fastest_lap",
                "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    "pit_stops": {"raceId": "race_id", "driverId": "driver_id"},
    "lap_times": {"raceId": "race_id", "driverId": "driver_id"},
    "qualifying": {"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
                   "constructorId": "constructor_id"},
}


def shape(dataset: str, raw: DataFrame, data_source: str, file_date: str | None,
          spec: TableSpec, clock=None) -> DataFrame:
    """Raw rows -> processed columns of ``spec``.

    Facts keep each row's own ``file_date`` when ``file_date`` is None (a range
    of drops); snapshots are stamped with the drop being loaded."""
    df = raw
    if dataset == "drivers":
        df = df.withColumn("name", display_name(F.col("name")))
    if dataset == "races":
        df = df.withColumn("race_timestamp", start_timestamp(F.col("date"), F.col("time")))
    df = df.withColumnsRenamed(RENAMES[dataset])
    if dataset != "races":
        if dataset in SNAPSHOTS or file_date is not None:
            df = add_lineage(df, data_source, file_date)
        else:
            df = df.withColumn("data_source", F.lit(data_source))
    df = add_audit_time(df, "ingestion_date", clock)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def dedupe_drop(dataset: str, df: DataFrame) -> DataFrame:
    """Within each drop, results keep one row per (race, driver) with the
    lowest result id (NULL driver counts as one value).  Identical copies of
    the other facts are collapsed by :func:`latest_versions`."""
    if dataset == "results":
        return lowest_per_key(df, ["file_date", "race_id", "driver_id"], "result_id")
    return df


def ingest_snapshot(source, wh: Warehouse, dataset: str, data_source: str,
                    file_date: str, clock=None, report: bool = True) -> tuple[int, int]:
    """Replace a snapshot table (circuits, races, constructors, drivers) with a
    drop's snapshot.  Returns (rows read, rows in table) when ``report``.

    An empty snapshot leaves the table as it was."""
    spec = processed_specs(wh.race_bucket_width)[dataset]
    raw = source.drop(dataset, file_date)
    if wh.exists(spec) and raw.isEmpty():
        return 0, wh.count(spec) if report else -1
    wh.overwrite(spec, shape(dataset, raw, data_source, file_date, spec, clock))
    if not report:
        return -1, -1
    return raw.count(), wh.count(spec)


def prepare_fact_drops(source, dataset: str, data_source: str, drops: Sequence[str],
                       spec: TableSpec, clock=None) -> DataFrame:
    """Shaped, per-drop deduplicated rows of the given drops (not yet validated).
    Results that name no race are left out; see :func:`quarantine_raceless`."""
    raw = source.facts(dataset, drops)
    if dataset == "results":
        raw = raw.where(F.col("raceId").isNotNull())
    shaped = shape(dataset, raw, data_source, None, spec, clock)
    return dedupe_drop(dataset, shaped)


def quarantine_raceless(source, wh: Warehouse, drops: Sequence[str]) -> None:
    """Set the drops' results without a race id aside, whole and with their drop date. Loading a
    drop again replaces what it set aside before."""
    raceless = source.facts("results", drops).where(F.col("raceId").isNull())
    wh.replace_drops(RESULTS_WITHOUT_RACE, raceless, drops)


def ingest_fact(source, wh: Warehouse, dataset: str, data_source: str, file_date: str,
                clock=None, report: bool = True) -> tuple[int, int]:
    """Upsert one drop of a fact dataset.  Returns (rows read, rows in table).

    An empty drop reads 0 rows and leaves the table as it was."""
    return catch_up_facts(source, wh, dataset, data_source, [file_date], clock, report)


def latest_versions(dataset: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the version of the latest drop carrying it.

    Each key's rows are compared in drop order, so every row is shuffled at
    most once, and not at all if ``rows`` are dealt out by one of the keys.
    Identical copies count once; two versions in one drop are a conflict.  A
    conflict, or a NULL race id, raises an error from inside the job, so the
    write that consumes these rows aborts and commits nothing."""
    keys = list(keys)
    payload = [c for c in rows.columns if c not in keys and c != "file_date"]
    own = Window.partitionBy(*keys).orderBy("file_date")
    version = F.struct(*payload) if payload else F.lit(0)
    # Versions of one drop are neighbours: if any two differ, so do two next to each other.
    conflict = (F.lag("file_date").over(own) == F.col("file_date")) & ~F.lag(version).over(own).eqNullSafe(version)
    compared = rows.select("*", conflict.alias("_conflict"), F.lead("file_date").over(own).isNull().alias("_last"))
    checked = (F.when(F.col("race_id").isNull(), F.raise_error(F.lit(f"{dataset}: NULL race_id in a drop")))
               .when(F.col("_conflict"), F.raise_error(F.concat(F.lit(f"{dataset}: different rows share key "), F.to_json(F.struct(*keys)))))
               .otherwise(F.col("_last")))
    return compared.where(checked).select(*rows.columns)


ROWS_PER_TASK = 500_000


def by_partition(rows: DataFrame, partition: str, count: int) -> DataFrame:
    """``rows`` dealt out by a partition column. Many rows get as many tasks as keep each small enough to sort in memory,
    whatever number of shuffle partitions the session has; fewer rows leave the number to adaptive execution."""
    tasks = count // ROWS_PER_TASK + 1
    return rows.repartition(tasks, partition) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(partition)


def catch_up_facts(source, wh: Warehouse, dataset: str, data_source: str,
                   drops: Sequence[str], clock=None, report: bool = True) -> tuple[int, int]:
    """Apply the given drops of a fact dataset, in date order, in one pass.

    Rows are shaped and deduplicated per drop, validated and reduced to the
    row of the latest drop per key, then upserted once.  The table equals the
    one left by upserting the drops one at a time.  Empty drops leave the
    table as it was."""
    spec = processed_specs(wh.race_bucket_width)[dataset]
    drops = sorted(drops)
    if not drops:
        return 0, (wh.count(spec) if report else -1)
    raw = source.facts(dataset, drops)
    read = raw.count()
    if read == 0:
        return 0, (wh.count(spec) if report else -1)
    if dataset == "results":
        quarantine_raceless(source, wh, drops)
    rows = prepare_fact_drops(source, dataset, data_source, drops, spec, clock)
    # Lineage and audit time are the same for every row: they are added again behind the shuffle, the only one of a first load.
    rows = rows.drop("data_source", "ingestion_date").withColumn(spec.partition_by, spec.partition_expr)
    races = (raw.where(F.col("raceId").isNotNull()) if dataset == "results" else raw).select(F.col("raceId").alias("race_id"))
    parts = wh.touched_partitions(spec, races) if len(drops) == 1 or wh.exists(spec) else None
    pending = latest_versions(dataset, by_partition(rows, spec.partition_by, read), [spec.partition_by, *spec.keys])
    pending = add_audit_time(pending.withColumn("data_source", F.lit(data_source)), "ingestion_date", clock)
    # NULL non-race key parts match each other, so replaying a drop is idempotent.
    wh.upsert(spec, pending.select(*spec.columns), null_safe=True, duplicates="checked", parts=parts,
              drop_date=drops[0] if len(drops) == 1 else None, placed=True)
    return (read, wh.count(spec)) if report else (-1, -1)


def ingest_dataset(source, wh: Warehouse, dataset: str, data_source: str, file_date: str,
                   clock=None, report: bool = True) -> tuple[int, int]:
    if dataset in SNAPSHOTS:
        return ingest_snapshot(source, wh, dataset, data_source, file_date, clock, report)
    return ingest_fact(source, wh, dataset, data_source, file_date, clock, report)


def ingest_batch(source, wh: Warehouse, data_source: str, file_date: str, clock=None,
                 report: bool = True, datasets: Sequence[str] = SNAPSHOTS + FACTS) -> list[tuple]:
    """Load the datasets of one drop (all eight by default), snapshots first;
    the first failing dataset stops the batch.  Returns (dataset, rows_read,
    rows_in_table)."""
    out = []
    for dataset in [d for d in SNAPSHOTS + FACTS if d in datasets]:
        read, held = ingest_dataset(source, wh, dataset, data_source, file_date, clock, report)
        out.append((dataset, int(read), int(held)))
    return out


def catch_up_batch(source, wh: Warehouse, data_source: str, drops: Sequence[str],
                   clock=None, datasets: Sequence[str] = SNAPSHOTS + FACTS) -> list[tuple]:
    """Bring the processed tables up to the last of ``drops`` in one pass per
    dataset (snapshots once, facts collapsed per key)."""
    out = []
    if not drops:
        return out
    last = sorted(drops)[-1]
    for dataset in [d for d in SNAPSHOTS if d in datasets]:
        out.append((dataset, *ingest_snapshot(source, wh, dataset, data_source, last, clock, False)))
    for dataset in [d for d in FACTS if d in datasets]:
        out.append((dataset, *catch_up_facts(source, wh, dataset, data_source, drops, clock, False)))
    return out


def load_partial_drops(source, wh: Warehouse, data_source: str, drops: Sequence[str], clock=None) -> DataFrame:
    """Load the facts of ``drops`` into empty processed tables although some drops lack whole datasets, and report for each drop and
    dataset whether it was loaded or is missing, the rows read, and the rows that the table held after that drop.

    Missing datasets are neither read nor written. All drops of a dataset are merged at once; a table's size after each drop follows
    from the first drop that brought each key."""
    reports = []
    for dataset in FACTS:
        spec = processed_specs(wh.race_bucket_width)[dataset]
        every = wh.spark.createDataFrame([(d,) for d in drops], "file_date string")
        present = source.delivered(dataset, drops)
        counts = wh.spark.createDataFrame([], "file_date string, rows_read long, new long")
        if present:
            catch_up_facts(source, wh, dataset, data_source, present, clock, report=False)
            rows = prepare_fact_drops(source, dataset, data_source, present, spec, clock)
            first = rows.groupBy(*spec.keys).agg(F.min("file_date").alias("file_date")).groupBy("file_date").agg(F.count(F.lit(1)).alias("new"))
            counts = source.facts(dataset, present).groupBy("file_date").agg(F.count(F.lit(1)).alias("rows_read")).join(first, "file_date", "left")
        # One row per drop: a window over the calendar.
        so_far = Window.partitionBy("dataset").orderBy("file_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reports.append(every.join(counts, "file_date", "left").withColumn("dataset", F.lit(dataset)).select(
            "file_date", "dataset", F.when(F.col("rows_read") > 0, "loaded").otherwise("missing").alias("status"),
            F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("rows_in_table")))
    return reduce(DataFrame.unionByName, reports)


INGEST_REPORT_SCHEMA = "dataset STRING, rows_read BIGINT, rows_in_table BIGINT"


# -- validation, staging, partition replacement --------------------------------------

def validate_and_clean(source, wh: Warehouse, file_date: str) -> tuple[DataFrame, DataFrame]:
    """Tag one drop of results with the first failing check; write the
    rejected rows to the quarantine zone (they replace those of an earlier run,
    also when none are left) and return (clean rows, tagged rows).
    The job never fails on bad rows."""
    from pitwall.plans.audits import validate_results
    drop = source.drop("results", file_date)
    tagged = validate_results(drop, source.drop("races", file_date),
                              source.drop("drivers", file_date),
                              source.drop("constructors", file_date))
    wh.replace_drops(QUARANTINE, tagged.where(F.col("reason").isNotNull()), [file_date])
    clean_ids = tagged.where(F.col("reason").isNull()).select("resultId").distinct()
    clean = drop.join(clean_ids, "resultId", "left_semi")
    return clean, tagged


def stage_raw_batch(source, stage_root: str, file_date: str) -> list[tuple[str, int]]:
    """Copy one drop of every dataset, typed but otherwise unchanged, to
    ``<stage_root>/<file_date>/<dataset>`` as Parquet.  A rerun replaces the
    drop's folder.  Returns rows written per dataset (read back)."""
    out = []
    for dataset in SNAPSHOTS + FACTS:
        path = f"{stage_root}/{file_date}/{dataset}"
        source.drop(dataset, file_date).write.mode("overwrite").parquet(path)
        staged = source.spark.read.parquet(path)
        out.append((dataset, staged.count()))
    return out


def lap_partition_spec(race_bucket_width: int = 100) -> TableSpec:
    """Lap times for whole-race replacement, laid out by ranges of race ids: the
    number of folders and files stays small however many races there are."""
    spec = processed_specs(race_bucket_width)["lap_times"]
    return TableSpec("lap_times_by_race", "processed", spec.schema, keys=(),
                     partition_by=spec.partition_by, partition_expr=spec.partition_expr,
                     cluster_by=("race_id",))


def replace_lap_partitions(source, wh: Warehouse, data_source: str, drops: Sequence[str],
                           clock=None) -> None:
    """Apply lap-time drops by replacing, for each race present, all of that
    race's rows with the drop's rows as they are (copies kept, no key
    check).  Several drops in one call leave each race with the rows of the
    latest drop that contained it.  Other races keep their rows, and ranges
    of races that no drop touches keep their files."""
    spec = lap_partition_spec(wh.race_bucket_width)
    drops = sorted(drops)
    raw = source.facts("lap_times", drops)
    rows = shape("lap_times", raw, data_source, None, spec, clock)
    if len(drops) > 1:
        latest = rows.groupBy("race_id").agg(F.max("file_date").alias("_latest"))
        rows = (rows.join(latest, "race_id")
                .where(F.col("file_date") == F.col("_latest")).drop("_latest"))
    rows = rows.select(*spec.columns)
    if wh.exists(spec):
        held = wh.read_partitions(spec, wh.touched_partitions(spec, rows))
        replaced = rows.select(F.col("race_id").alias("_race")).distinct()
        rows = held.join(replaced, F.col("race_id").eqNullSafe(F.col("_race")), "left_anti").unionByName(rows)
    wh.replace_partitions(spec, rows)
