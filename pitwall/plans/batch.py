"""Drop-level orchestration: load a drop only if present, process it end to
end, replay every drop, and resume a stopped run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.tables import TableSpec, Warehouse
from pitwall.plans import ingest, presentation
from pitwall.plans.layout import PRESENTATION, processed_specs
from pitwall.sources.schemas import DATASETS, columns

COMPLETED = TableSpec("completed_drops", "control", columns(
    "file_date STRING, completed_at TIMESTAMP"))

TABLE_ORDER = list(DATASETS) + ["race_results", "driver_standings", "constructor_standings",
                                "calculated_race_results"]


def table_counts(wh: Warehouse) -> list[tuple[str, int]]:
    """Row count of every processed and presentation table (0 if never
    created), gathered in a single job."""
    specs = {**processed_specs(wh.race_bucket_width), **PRESENTATION}
    parts = [wh.read(specs[name]).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows")
             for name in TABLE_ORDER if wh.exists(specs[name])]
    found = {}
    if parts:
        found = {r.table_name: int(r.rows) for r in reduce(DataFrame.unionByName, parts).collect()}
    return [(name, found.get(name, 0)) for name in TABLE_ORDER]


def ingest_if_present(source, wh: Warehouse, data_source: str, file_date: str,
                      clock=None) -> tuple[str, str, int]:
    """Probe for the drop first; load all datasets only when it exists.

    Returns (file_date, 'loaded' | 'skipped', datasets loaded).  A missing
    drop creates or changes no table."""
    if not source.has_drop(file_date):
        return file_date, "skipped", 0
    loaded = ingest.ingest_batch(source, wh, data_source, file_date, clock, report=False)
    return file_date, "loaded", len(loaded)


def process_batch(source, wh: Warehouse, data_source: str, file_date: str,
                  clock=None, catalog_prefix: str | None = None,
                  validate: bool = False) -> list[tuple[str, int]]:
    """One drop from raw rows to presentation tables.  Presentation tables are
    refreshed only after every dataset of the drop loaded; a failure stops
    the run before any transformation.  With ``validate`` the drop's results
    are checked first: failing rows go to the quarantine table and only clean
    rows are loaded.  With ``catalog_prefix`` the tables are (re)registered by
    name afterwards for SQL users."""
    if validate and source.has_drop(file_date):
        from pitwall.sources.archive import OverlayArchive
        clean, _ = ingest.validate_and_clean(source, wh, file_date)
        others = source.table("results").where(F.col("file_date") != F.lit(file_date))
        source = OverlayArchive(source, {"results": others.unionByName(clean)})
    _, status, _ = ingest_if_present(source, wh, data_source, file_date, clock)
    if status == "loaded":
        presentation.refresh_presentation(wh, file_date, clock)
        if catalog_prefix:
            register_all(wh, catalog_prefix)
    return table_counts(wh)


def register_all(wh: Warehouse, prefix: str) -> list[str]:
    """Register every processed and presentation table in the session catalog."""
    from pitwall.operators.catalog import register_warehouse
    specs = {**processed_specs(wh.race_bucket_width), **PRESENTATION}
    return register_warehouse(wh, [specs[n] for n in TABLE_ORDER], prefix)


def named_tables(wh: Warehouse, prefix: str) -> DataFrame:
    """zone, table_name, columns and rows of every registered table, as its name gives them."""
    specs = {**processed_specs(wh.race_bucket_width), **PRESENTATION}
    tables = [(specs[n], wh.spark.table(f"{prefix}_{specs[n].zone}.{n}")) for n in TABLE_ORDER if wh.exists(specs[n])]
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.zone).alias("zone"), F.lit(spec.name).alias("table_name"),
                                                          F.lit(len(table.columns)).alias("columns"), "rows")
        for spec, table in tables])


def replay_all_drops(source, wh: Warehouse, data_source: str, upto: str | None = None,
                     clock=None, one_pass: bool = True) -> list[tuple[str, int]]:
    """Rebuild every table from the drops in ascending date order.

    ``wh`` must be a fresh warehouse (empty zones): the caller names a new
    generation folder rather than deleting tables in place.  With
    ``one_pass`` the drops are applied by :func:`catch_up`, one job per
    table; otherwise ``process_batch`` runs once per drop.  Both leave the
    same tables apart from audit times."""
    drops = source.list_drop_dates(upto)
    if one_pass:
        catch_up(source, wh, data_source, drops, clock)
    else:
        for file_date in drops:
            process_batch(source, wh, data_source, file_date, clock)
    return table_counts(wh)


def completed_drops(wh: Warehouse) -> set[str]:
    return {r.file_date for r in wh.read(COMPLETED).select("file_date").collect()}


def record_completed(wh: Warehouse, file_date: str) -> None:
    """Append a completion record; written only after every step of the drop."""
    row = wh.spark.createDataFrame([(file_date, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                   COMPLETED.schema)
    row.write.mode("append").parquet(wh.path(COMPLETED.zone, COMPLETED.name))


def run_drops(source, wh: Warehouse, data_source: str, drops: Sequence[str],
              clock=None) -> list[tuple[str, str]]:
    """Process drops in date order, skipping those with a completion record.

    A drop whose earlier run stopped part-way has no record and is rerun from
    its start; every step is an idempotent overwrite or merge, so rerunning
    a half-applied drop gives the same tables as running it once."""
    done = completed_drops(wh)
    statuses = []
    for file_date in sorted(drops):
        if file_date in done:
            statuses.append((file_date, "done_before"))
            continue
        process_batch(source, wh, data_source, file_date, clock)
        record_completed(wh, file_date)
        statuses.append((file_date, "processed"))
    return statuses


def resume_after_stop(source, wh: Warehouse, data_source: str, last_drop: str,
                      clock=None) -> list[tuple[str, str]]:
    """Restart a stopped run over every drop up to ``last_drop``."""
    return run_drops(source, wh, data_source, source.list_drop_dates(last_drop), clock)


# The datasets presentation tables are built from.
PRESENTATION_INPUTS = ("circuits", "races", "constructors", "drivers", "results")


def catch_up(source, wh: Warehouse, data_source: str, drops: Sequence[str],
             clock=None, datasets: Sequence[str] = DATASETS,
             tables: Sequence[str] = tuple(PRESENTATION)) -> None:
    """Bring the tables of a fresh warehouse up to the last of ``drops`` in
    one pass per table instead of one run per drop.  The tables equal those of
    running ``process_batch`` drop by drop, apart from audit times.
    ``datasets`` and ``tables`` limit the work to what a caller needs."""
    drops = sorted(drops)
    if not drops:
        return
    ingest.catch_up_batch(source, wh, data_source, drops, clock, datasets)
    if not tables:
        return
    specs = processed_specs(wh.race_bucket_width)
    # Both rebuilds below read each drop's results; keep them for the second.
    by_drop = results_by_drop(source, wh, data_source, drops, clock).persist()
    races, circuits, drivers, constructors = (wh.read(specs[n]) for n in
                                              ("races", "circuits", "drivers", "constructors"))
    standings = {"driver_standings", "constructor_standings"} & set(tables)
    if "race_results" in tables or standings:
        rr = presentation.rebuild_race_results(by_drop, races, circuits, drivers, constructors,
                                               clock)
        wh.overwrite(PRESENTATION["race_results"], rr)
        rr = wh.read(PRESENTATION["race_results"])
        if "driver_standings" in standings:
            wh.overwrite(PRESENTATION["driver_standings"], presentation.driver_standings_of(rr))
        if "constructor_standings" in standings:
            wh.overwrite(PRESENTATION["constructor_standings"],
                         presentation.constructor_standings_of(rr))
    if "calculated_race_results" in tables:
        scored = presentation.rebuild_scored(by_drop, races, drivers, constructors, clock)
        wh.overwrite(PRESENTATION["calculated_race_results"], scored)
    by_drop.unpersist()


def results_by_drop(source, wh: Warehouse, data_source: str, drops: Sequence[str],
                    clock=None) -> DataFrame:
    """Each drop's processed results as they stood right after that drop was
    loaded: the drop's shaped rows, one per race and driver."""
    spec = processed_specs(wh.race_bucket_width)["results"]
    return ingest.prepare_fact_drops(source, "results", data_source, list(drops), spec, clock)
