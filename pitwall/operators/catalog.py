"""Zones and tables in Spark's session catalog.

Stored tables live at paths (see :class:`pitwall.operators.tables.Warehouse`);
registering them as external tables lets SQL users query them by name.
Dropping an external table or database removes only the catalog entry, never
the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.operators.tables import TableSpec, Warehouse


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_zone(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if absent, optionally rooted at ``location``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{loc}")


def describe_zone(spark: SparkSession, database: str) -> DataFrame:
    """Database metadata (name, location, ...) as rows."""
    return spark.sql(f"DESCRIBE DATABASE {_quote(database)}")


def reset_zone(spark: SparkSession, database: str, location: str) -> None:
    """Empty a zone's catalog entries; create the zone at ``location`` if absent.

    Tables registered by pitwall are external, so dropping them keeps their files.
    The database itself is never dropped, as that would delete its folder."""
    create_zone(spark, database, location)
    for table in spark.catalog.listTables(database):
        if not table.isTemporary:
            kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} IF EXISTS {_quote(database)}.`{table.name}`")


def column_list(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_typed_table(spark: SparkSession, name: str, schema: StructType, location: str,
                       partition_by: str | None = None) -> None:
    """Create an empty Parquet table with declared columns if absent."""
    part = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({column_list(schema)}) "
              f"USING parquet{part} LOCATION '{location}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if present; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for later SQL in this session."""
    df.createOrReplaceTempView(name)
    return df


def register_table(spark: SparkSession, database: str, wh: Warehouse, spec: TableSpec) -> str:
    """Register one stored table by name, with its partitions, and refresh it.

    Call again after a path write so the catalog sees new partitions. Where the files are laid out by a
    derived column, the files' table is called ``<name>_files``, and ``<name>`` is a view without that column."""
    name, stored = f"{database}.{spec.name}", spec.storage_schema()
    derived = stored.names != spec.columns
    files = f"{name}_files" if derived else name
    create_typed_table(spark, files, stored, wh.path(spec.zone, spec.name), spec.partition_by)
    if spec.partition_by:
        spark.catalog.recoverPartitions(files)
    spark.catalog.refreshTable(files)
    if derived:
        declared = ", ".join(f"`{c}`" for c in spec.columns)
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT {declared} FROM {_quote(files)}")
    return name


def register_warehouse(wh: Warehouse, specs: list[TableSpec], prefix: str = "pitwall") -> list[str]:
    """Register every existing table of ``specs`` in a database per zone
    (``<prefix>_<zone>``). Databases have folders of their own, apart from the data."""
    names = []
    for spec in specs:
        if not wh.exists(spec):
            continue
        database = f"{prefix}_{spec.zone}"
        create_zone(wh.spark, database, f"{wh.root}/_databases/{database}")
        names.append(register_table(wh.spark, database, wh, spec))
    return names
