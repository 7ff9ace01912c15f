"""The raw archive as delivered: one Parquet table per dataset.

Fact tables hold every drop, stamped with ``file_date``; snapshot tables hold
the latest snapshot and belong to every drop.  A drop is read with a filter on
``file_date``, which Parquet row-group statistics turn into skipped row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.schemas import FACTS, SNAPSHOTS, archive_schema


class Archive:
    """Every drop of every dataset; subclasses say where the tables live."""

    spark: SparkSession

    def table(self, dataset: str) -> DataFrame:
        raise NotImplementedError

    def facts(self, dataset: str, drops) -> DataFrame:
        """Rows of a fact dataset from the given drops (one scan, pushed-down filter)."""
        return self.table(dataset).where(F.col("file_date").isin(list(drops)))

    def drop(self, dataset: str, file_date: str) -> DataFrame:
        """One drop of a dataset: fact rows stamped ``file_date``, or the whole snapshot."""
        df = self.table(dataset)
        if dataset in FACTS:
            df = df.where(F.col("file_date") == F.lit(file_date))
        return df

    def drop_dates(self) -> DataFrame:
        """Distinct drop dates across the four fact datasets (one small column)."""
        parts = [self.table(t).select("file_date") for t in FACTS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.where(F.col("file_date").isNotNull()).distinct()

    def list_drop_dates(self, upto: str | None = None) -> list[str]:
        """Drop dates in ascending order.  Text order equals date order for
        ``yyyy-MM-dd``; the list is bounded by the calendar, not by row counts."""
        df = self.drop_dates()
        if upto is not None:
            df = df.where(F.col("file_date") <= F.lit(upto))
        return sorted(r.file_date for r in df.collect())

    def delivered(self, dataset: str, drops) -> list[str]:
        """Those of ``drops`` that hold rows of a fact dataset."""
        return sorted(r.file_date for r in self.facts(dataset, drops).select("file_date").distinct().collect())

    def has_drop(self, file_date: str) -> bool:
        """True when any fact dataset has a row stamped ``file_date`` (exact text).

        Reads at most one row per dataset; row groups whose statistics exclude
        the date are skipped without being decoded.
        """
        probes = [self.table(t).where(F.col("file_date") == F.lit(file_date))
                  .select(F.lit(t).alias("t")).limit(1) for t in FACTS]
        out = probes[0]
        for p in probes[1:]:
            out = out.unionByName(p)
        return len(out.limit(1).collect()) > 0

    @staticmethod
    def snapshot_datasets() -> tuple[str, ...]:
        return SNAPSHOTS

    @staticmethod
    def fact_datasets() -> tuple[str, ...]:
        return FACTS


class RawArchive(Archive):
    """Typed access to ``<root>/<dataset>.parquet`` tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}.parquet"

    def table(self, dataset: str) -> DataFrame:
        """The whole dataset under its declared schema, copies included."""
        return self.spark.read.schema(archive_schema(dataset)).parquet(self.path(dataset))


class FrameArchive(Archive):
    """An archive over DataFrames already at hand (for example one streaming
    micro-batch, or rows a caller assembled); missing datasets read empty."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self.frames = frames

    def table(self, dataset: str) -> DataFrame:
        schema = archive_schema(dataset)
        df = self.frames.get(dataset)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


class OverlayArchive(Archive):
    """An archive with some datasets replaced, for example results that
    passed validation; other datasets read from ``base``."""

    def __init__(self, base: Archive, overrides: dict[str, DataFrame]):
        self.spark = base.spark
        self.base = base
        self.overrides = overrides

    def table(self, dataset: str) -> DataFrame:
        if dataset in self.overrides:
            schema = archive_schema(dataset)
            return self.overrides[dataset].select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self.base.table(dataset)

    def has_drop(self, file_date: str) -> bool:
        return self.base.has_drop(file_date)
