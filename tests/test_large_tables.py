"""What keeps loads and reports small on tables of many races: few folders, and no task that holds a whole season."""

import contextlib
import io

from pyspark.sql import functions as F

from pitwall.operators.tables import Warehouse
from pitwall.plans import ingest, timelines
from pitwall.session import apply_job_conf
from pitwall.sources.archive import FrameArchive
from pitwall.sources.schemas import archive_schema


def frame(spark, dataset, rows):
    """Rows given as dicts, with null for what they leave out."""
    schema = archive_schema(dataset)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_replacing_races_needs_few_folders_and_keeps_their_neighbours(spark, scratch):
    lap = lambda race, n, drop: {"raceId": race, "driverId": 1, "lap": n, "file_date": drop}
    first, second = "2024-01-07", "2024-01-14"
    rows = [lap(race, n, first) for race in range(200) for n in (1, 2)] + [lap(7, 9, second), lap(7, 9, second)]
    archive, wh = FrameArchive(spark, {"lap_times": frame(spark, "lap_times", rows)}), Warehouse(spark, scratch)
    for drop in (first, second):
        ingest.replace_lap_partitions(archive, wh, "feed", [drop])
    spec = ingest.lap_partition_spec(wh.race_bucket_width)
    stored = wh.read(spec)
    assert sorted((r.lap, r.file_date) for r in stored.where("race_id = 7").collect()) == [(9, second)] * 2
    assert stored.where("race_id <> 7").count() == 398
    folders = stored.select(F.regexp_extract(F.input_file_name(), "(.*)/", 1).alias("folder")).distinct()
    assert folders.count() == 2


class PlannedWrites(Warehouse):
    """A warehouse that keeps the plan of every write of one table."""

    def __init__(self, spark, root, table):
        super().__init__(spark, root)
        self.table, self.plans = table, []

    def _prepare(self, spec, *given):
        out = super()._prepare(spec, *given)
        if spec.name == self.table:
            with contextlib.redirect_stdout(io.StringIO()) as text:
                out.explain()
            self.plans.append(text.getvalue())
        return out


def test_a_first_load_shuffles_each_lap_once(spark, scratch):
    lap = lambda race, n, position, drop: {"raceId": race, "driverId": 1, "lap": n, "position": position, "file_date": drop}
    rows = [lap(1, 1, 4, "2024-01-07"), lap(1, 1, 4, "2024-01-07"), lap(1, 1, 3, "2024-01-14"), lap(500, 1, 1, "2024-01-07")]
    root = f"{scratch}/raw/lap_times.parquet"
    frame(spark, "lap_times", rows).write.parquet(root)
    archive, wh = FrameArchive(spark, {"lap_times": spark.read.parquet(root)}), PlannedWrites(spark, f"{scratch}/wh", "lap_times")
    assert ingest.catch_up_facts(archive, wh, "lap_times", "feed", ["2024-01-07", "2024-01-14"]) == (4, 2)
    assert [plan.count("Exchange") for plan in wh.plans] == [1]
    stored = wh.read(ingest.processed_specs()["lap_times"]).select("race_id", "position", "file_date").collect()
    assert sorted(map(tuple, stored)) == [(1, 3, "2024-01-14"), (500, 1, "2024-01-07")]


def test_listing_a_table_takes_a_bounded_number_of_tasks(spark):
    apply_job_conf(spark)
    assert int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) <= 32


def test_few_partitions_are_read_without_listing_the_others(spark, scratch):
    wh, spec = Warehouse(spark, scratch), ingest.lap_partition_spec()
    wh.overwrite(spec, spark.range(500).selectExpr("id AS race_id").select(
        *[F.col(f.name) if f.name == "race_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields]))
    few = wh.read_partitions(spec, [1, 3, 77, None])
    assert {r.race_id // 100 for r in few.collect()} == {1, 3} and few.count() == 200 and len(few.inputFiles()) == 2
    assert wh.read_partitions(spec, [77]).count() == 0


def test_standings_repeat_totals_only_where_ranks_are_dealt(spark, monkeypatch):
    result = lambda race, driver, points, drop: (race, 2020 + race, f"Driver {driver}", "Any", points, 1, drop)
    source = spark.createDataFrame([result(1, 1, 5.0, "2024-01-07"), result(1, 2, 9.0, "2024-01-14"), result(1, 3, 7.0, "2024-01-21"), result(2, 1, 1.0, "2024-01-28")],
                                   "race_id long, race_year int, driver_name string, driver_nationality string, points float, position int, file_date string")
    plans, rank = [], timelines.rank_within

    def kept(versions, *given):
        with contextlib.redirect_stdout(io.StringIO()) as text:
            versions.explain()
        plans.append(text.getvalue())
        return rank(versions, *given)

    monkeypatch.setattr(timelines, "rank_within", kept)
    found = timelines.standings_changes(source).select("file_date", "race_year", "driver_name", "rank_before", "rank_after").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("2024-01-07", 2021, "Driver 1", None, 1), ("2024-01-14", 2021, "Driver 1", 1, 2), ("2024-01-14", 2021, "Driver 2", None, 1),
        ("2024-01-21", 2021, "Driver 1", 2, 3), ("2024-01-21", 2021, "Driver 3", None, 2), ("2024-01-28", 2022, "Driver 1", None, 1)]
    # A plan is printed from its end: the rows are repeated behind the last shuffle.
    assert 0 < plans[0].find("Generate explode") < plans[0].index("Exchange hashpartitioning")


def test_tasks_of_a_large_load_grow_with_its_rows(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).selectExpr("id % 300 AS race_bucket")
    assert ingest.by_partition(rows, "race_bucket", 1000).rdd.getNumPartitions() == 101
    assert ingest.by_partition(rows, "race_bucket", 1000).groupBy("race_bucket", F.spark_partition_id()).count().count() == 300
