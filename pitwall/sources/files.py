"""Dated drops of raw text files, and external tables over raw data.

A drop is the folder ``<raw_root>/<file_date>/``.  Each dataset has its own
layout: CSV with a header, a folder of headerless CSV parts, JSON lines
(flat or nested), a multi-line JSON document, or a folder of such documents.
Readers always bind a declared schema and keep Spark's PERMISSIVE mode, so a
value that cannot be converted becomes NULL and its row survives.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitwall.operators.tables import path_exists
from pitwall.sources.schemas import (
    CONSTRUCTORS_DDL, FACTS, RAW_SCHEMAS, archive_schema,
)


@dataclass(frozen=True)
class RawLayout:
    """How one dataset is laid out inside a drop folder."""

    dataset: str
    relpath: str
    fmt: str  # "csv" or "json"
    options: dict = field(default_factory=dict)
    ddl: str | None = None  # a DDL string instead of a StructType

    def schema(self):
        return self.ddl if self.ddl else RAW_SCHEMAS[self.dataset]


# The layout of every dataset inside a drop folder.
LAYOUTS = {
    "circuits": RawLayout("circuits", "circuits.csv", "csv", {"header": "true"}),
    "races": RawLayout("races", "races.csv", "csv", {"header": "true"}),
    "constructors": RawLayout("constructors", "constructors.json", "json", ddl=CONSTRUCTORS_DDL),
    "drivers": RawLayout("drivers", "drivers.json", "json"),
    "results": RawLayout("results", "results.json", "json"),
    "pit_stops": RawLayout("pit_stops", "pit_stops.json", "json", {"multiLine": "true"}),
    "lap_times": RawLayout("lap_times", "lap_times", "csv", {"header": "false"}),
    "qualifying": RawLayout("qualifying", "qualifying", "json", {"multiLine": "true"}),
}


def read_csv_with_header(spark: SparkSession, path: str, schema) -> DataFrame:
    """One CSV file (or folder) whose first line is a header; columns bind by position."""
    return spark.read.schema(schema).option("header", "true").csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """A folder of headerless CSV parts read as one table; no line is skipped."""
    return spark.read.schema(schema).option("header", "false").csv(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """One JSON object per line, bound by field name; nested objects become structs.

    ``schema`` may be a StructType or a DDL string."""
    return spark.read.schema(schema).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema) -> DataFrame:
    """A JSON document spanning lines (file or folder); a top-level array
    yields one row per element.  Such a file cannot be split, so large inputs
    should arrive as a folder of parts."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_layout(spark: SparkSession, layout: RawLayout, path: str) -> DataFrame:
    reader = spark.read.schema(layout.schema())
    for key, value in layout.options.items():
        reader = reader.option(key, value)
    return reader.format(layout.fmt).load(path)


class DropFolders:
    """Raw drops as dated folders of CSV and JSON files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, dataset: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{LAYOUTS[dataset].relpath}"

    def delivers(self, dataset: str, file_date: str) -> bool:
        """Whether the drop's folder holds the dataset; no file is read."""
        return path_exists(self.spark, self.path(dataset, file_date))

    def delivered(self, dataset: str, drops) -> list[str]:
        """Those of ``drops`` that hold the dataset."""
        return [d for d in sorted(drops) if self.delivers(dataset, d)]

    def drop(self, dataset: str, file_date: str) -> DataFrame:
        """One dataset of one drop, in the archive schema (facts gain ``file_date``). A dataset that the drop lacks has no rows."""
        if not self.delivers(dataset, file_date):
            return self.spark.createDataFrame([], archive_schema(dataset))
        df = read_layout(self.spark, LAYOUTS[dataset], self.path(dataset, file_date))
        if dataset in FACTS:
            df = df.withColumn("file_date", F.lit(file_date))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in archive_schema(dataset).fields])

    def list_drop_dates(self, upto: str | None = None) -> list[str]:
        """Drop folders under the root, in date order (listing paths only)."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(self.root).select("path"))
        dates = files.select(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/", 1).alias("d"))
        found = sorted({r.d for r in dates.where(F.col("d") != "").distinct().collect()})
        return [d for d in found if upto is None or d <= upto]

    def table(self, dataset: str) -> DataFrame:
        """Every drop of a dataset: facts stamped per drop; snapshots from the latest drop."""
        drops = self.list_drop_dates()
        if dataset in FACTS:
            return self.facts(dataset, drops)
        return self.drop(dataset, drops[-1])

    def facts(self, dataset: str, drops) -> DataFrame:
        """Rows of a fact dataset from several drop folders, each stamped with its date."""
        from functools import reduce
        return reduce(DataFrame.unionByName, [self.drop(dataset, d) for d in drops])

    def has_drop(self, file_date: str) -> bool:
        """True when the drop folder holds at least one file.

        Only file paths and lengths are listed (``binaryFile`` with the content
        column pruned), so nothing is read from the files themselves."""
        try:
            files = (self.spark.read.format("binaryFile")
                     .option("recursiveFileLookup", "true")
                     .load(f"{self.root}/{file_date}")
                     .select("path", "length"))
            return len(files.limit(1).collect()) > 0
        except AnalysisException:
            return False


def register_external_table(spark: SparkSession, table: str, path: str, fmt: str,
                            schema, options: dict | None = None) -> DataFrame:
    """Register (or re-register) a table over files in place.

    Dropping the table later keeps the files, since the table is external."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if isinstance(schema, str):
        from pyspark.sql.types import StructType
        schema = StructType.fromDDL(schema)
    return spark.catalog.createTable(table, path=path, source=fmt, schema=schema,
                                     **(options or {}))
