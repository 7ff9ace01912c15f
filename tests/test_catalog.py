"""Catalog registration over stored tables; dropping keeps the files."""

import os

from pitwall.operators import catalog
from pitwall.operators.tables import TableSpec, Warehouse, race_bucket
from pitwall.sources.schemas import columns


def test_register_query_and_drop_keeps_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    spec = TableSpec("scores", "presentation", columns("race_year INT, name STRING, pts DOUBLE"),
                     keys=("race_year", "name"), partition_by="race_year")
    wh.overwrite(spec, spark.createDataFrame([(2000, "a", 1.0), (2001, "b", 2.0)], spec.schema))
    prefix = "case" + os.path.basename(scratch).replace("-", "_")
    names = catalog.register_warehouse(wh, [spec], prefix=prefix)
    assert names == [f"{prefix}_presentation.scores"]
    assert spark.table(names[0]).count() == 2
    assert spark.sql(f"SELECT sum(pts) FROM {names[0]} WHERE race_year = 2001").collect()[0][0] == 2.0
    wh.upsert(spec, spark.createDataFrame([(2002, "c", 3.0)], spec.schema))
    catalog.register_table(spark, f"{prefix}_presentation", wh, spec)
    assert spark.table(names[0]).count() == 3
    described = {r[0]: r[1] for r in catalog.describe_zone(spark, f"{prefix}_presentation").collect()}
    assert described
    catalog.drop_table(spark, names[0])
    assert not catalog.table_exists(spark, names[0])
    assert wh.read(spec).count() == 3


def test_reset_keeps_every_file(spark, scratch):
    wh = Warehouse(spark, scratch)
    spec = TableSpec("scores", "presentation", columns("race_year INT, name STRING"), keys=("race_year", "name"))
    wh.overwrite(spec, spark.createDataFrame([(2000, "a")], spec.schema))
    database = f"reset{os.path.basename(scratch).replace('-', '_')}_presentation"
    names = catalog.register_warehouse(wh, [spec], prefix=database.removesuffix("_presentation"))
    catalog.reset_zone(spark, database, f"{scratch}/elsewhere")
    assert not catalog.table_exists(spark, names[0])
    assert wh.read(spec).count() == 1


def test_tables_by_name_hide_the_layout_and_see_new_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    spec = TableSpec("laps", "processed", columns("race_id BIGINT, lap INT"), keys=("race_id", "lap"),
                     partition_by="race_bucket", partition_expr=race_bucket(100))
    prefix = "layout" + os.path.basename(scratch).replace("-", "_")
    for race in (1, 250):
        wh.upsert(spec, spark.createDataFrame([(race, 1)], spec.schema))
        [name] = catalog.register_warehouse(wh, [spec], prefix=prefix)
        assert spark.table(name).columns == ["race_id", "lap"]
        assert sorted(spark.table(name).collect()) == sorted(wh.read(spec).collect())
