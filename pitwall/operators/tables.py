"""Partitioned Parquet tables with overwrite, partition replacement and merges.

Parquet has no MERGE, so an upsert is one full outer join on the key, written
back with dynamic partition overwrite: only the partitions the source touches
are read, merged and replaced; every other partition keeps its files.  The
partitions a drop touched are recorded, so later steps for that drop read
only those.  Writes go
through a ``rebalance`` hint on the partition column, so adaptive execution
splits a hot partition across tasks and packs small ones together.

The write of one merge is not atomic across partitions and assumes a single
writer per table; a transactional table format would provide both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (checked by resolving it, without reading it).
    Any other failure to resolve it is raised: an unreadable table isn't an absent one."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


class MergeKeyError(ValueError):
    """The source of a merge has NULL or conflicting keys; nothing was written."""


@dataclass(frozen=True)
class TableSpec:
    """Layout of one stored table.

    ``partition_by`` names the directory column.  When ``partition_expr`` is
    given the column is derived (for example a range bucket of race ids) and
    hidden from readers; otherwise it is one of the table's own columns."""

    name: str
    zone: str
    schema: StructType
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    partition_expr: Column | None = field(default=None, compare=False)
    # Rows are sorted by these columns inside each written file, so Parquet
    # row-group statistics on them are tight and filters skip row groups.
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def storage_schema(self) -> StructType:
        if self.partition_by and self.partition_expr is not None:
            from pyspark.sql.types import LongType, StructField
            return StructType(list(self.schema.fields) + [StructField(self.partition_by, LongType())])
        return self.schema


def race_bucket(width: int, race: str = "race_id") -> Column:
    """Range bucket of race ids: neighbouring races share a directory, so a
    weekly drop touches few directories and a table holds few of them."""
    return F.floor(F.col(race) / F.lit(width)).cast("bigint")


class Warehouse:
    """Zones (processed, presentation, quarantine, staging) under one root URI."""

    def __init__(self, spark: SparkSession, root: str, race_bucket_width: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.race_bucket_width = race_bucket_width
        # Tables that were found or written, and the partitions of drops recorded here: neither goes away.
        self._found: set[str] = set()
        self._recorded: dict[tuple[str, str, str], set] = {}

    def path(self, zone: str, table: str) -> str:
        return f"{self.root}/{zone}/{table}"

    def exists(self, spec: TableSpec) -> bool:
        """True once a write has created the table's folder.

        Resolving the path lists the table's folders; no data file is read, and
        a table that was found isn't looked for again.
        (A dynamic partition overwrite commits partitions without a
        ``_SUCCESS`` marker, so the folder itself is the signal.)"""
        path = self.path(spec.zone, spec.name)
        if path not in self._found and path_exists(self.spark, path):
            self._found.add(path)
        return path in self._found

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's rows in declared column order; an absent table reads empty."""
        if not self.exists(spec):
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.schema(spec.storage_schema()).parquet(self.path(spec.zone, spec.name))
        return df.select(*spec.columns)

    LISTED_ALONE = 1000

    def read_partitions(self, spec: TableSpec, values: list) -> DataFrame:
        """Rows of the given partitions only. The folders of a few are listed alone; of many, the
        filter prunes folders at the scan."""
        path, reader = self.path(spec.zone, spec.name), self.spark.read.schema(spec.storage_schema())
        if 0 < len(values) <= self.LISTED_ALONE and all(v is None or isinstance(v, int) for v in values):
            names = ",".join("__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values)
            try:
                df = reader.option("basePath", path).parquet(f"{path}/{spec.partition_by}={{{names}}}")
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return self.spark.createDataFrame([], spec.schema)
        else:
            df = reader.parquet(path)
        part = F.col(spec.partition_by)
        cond = part.isin(values)
        if any(v is None for v in values):
            cond = cond | part.isNull()
        return df.where(cond).select(*spec.columns)

    # -- writes ---------------------------------------------------------------

    def _prepare(self, spec: TableSpec, df: DataFrame, placed: bool = False) -> DataFrame:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if spec.partition_by and spec.partition_expr is not None:
            df = df.withColumn(spec.partition_by, spec.partition_expr)
        if spec.partition_by and not placed:
            df = df.hint("rebalance", spec.partition_by)
        if spec.cluster_by:
            df = df.sortWithinPartitions(*([spec.partition_by] if spec.partition_by else []),
                                         *spec.cluster_by)
        return df

    def overwrite(self, spec: TableSpec, df: DataFrame, placed: bool = False) -> None:
        """Replace the whole table; partitions absent from ``df`` disappear.

        ``placed`` says that the rows of each partition already lie together, so they aren't shuffled again."""
        out = self._prepare(spec, df, placed)
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if spec.partition_by:
            writer = writer.partitionBy(spec.partition_by)
        writer.parquet(self.path(spec.zone, spec.name))

    def replace_partitions(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``; create the table if absent."""
        if not spec.partition_by:
            raise ValueError(f"{spec.name} is not partitioned")
        out = self._prepare(spec, df)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(spec.partition_by).parquet(self.path(spec.zone, spec.name)))

    def replace_drops(self, spec: TableSpec, df: DataFrame, drops: Sequence[str]) -> None:
        """Make ``df`` all that a table laid out by ``file_date`` holds of ``drops``. A drop without
        rows in ``df`` ends up empty; other drops keep their files."""
        filled = {r[0] for r in df.select("file_date").distinct().collect()}
        if filled:
            self.replace_partitions(spec, df)
        if self.exists(spec):
            held = self.read(spec).where(F.col("file_date").isin(list(drops)))
            for stale in {r[0] for r in held.select("file_date").distinct().collect()} - filled:
                (df.where(F.lit(False)).select(*spec.columns).drop("file_date").write.mode("overwrite")
                 .option("partitionOverwriteMode", "static")
                 .parquet(f"{self.path(spec.zone, spec.name)}/file_date={stale}"))

    def touched_partitions(self, spec: TableSpec, df: DataFrame) -> list:
        """Distinct partition values of ``df``: one small list per write, bounded
        by the table's partition count, never by its rows."""
        expr = spec.partition_expr if spec.partition_expr is not None else F.col(spec.partition_by)
        return [r[0] for r in df.select(expr.alias("_p")).distinct().collect()]

    # -- drop manifest -----------------------------------------------------------

    MANIFEST = "manifest"

    def record_drop(self, spec: TableSpec, file_date: str, parts: list) -> None:
        """Remember which partitions a drop's rows were written to, so later
        steps for the same drop read only those partitions."""
        if parts:
            values = F.array(*[F.lit(None if p is None else str(p)).cast("string") for p in parts])
            (self.spark.range(0, 1, 1, 1).select(F.lit(spec.zone).alias("zone"), F.lit(spec.name).alias("table"),
                                                 F.lit(file_date).alias("file_date"), F.explode(values).alias("part"))
             .write.mode("append").parquet(f"{self.root}/_control/{self.MANIFEST}"))
        self._recorded.setdefault((spec.zone, spec.name, file_date), set()).update(parts)

    def drop_partitions(self, spec: TableSpec, file_date: str) -> list | None:
        """Partitions recorded for a drop, or None when none were recorded."""
        if known := self._recorded.get((spec.zone, spec.name, file_date)):
            return list(known)
        path = f"{self.root}/_control/{self.MANIFEST}"
        if not path_exists(self.spark, path):
            return None
        rows = (self.spark.read.schema("zone STRING, table STRING, file_date STRING, part STRING").parquet(path)
                .where((F.col("zone") == spec.zone) & (F.col("table") == spec.name)
                       & (F.col("file_date") == file_date)).select("part").distinct().collect())
        if not rows:
            return None
        ptype = dict((f.name, f.dataType) for f in spec.storage_schema().fields)[spec.partition_by]
        cast = int if ptype.typeName() in ("long", "integer") else str
        return [None if r.part is None else cast(r.part) for r in rows]

    def read_drop(self, spec: TableSpec, file_date: str) -> DataFrame:
        """A drop's rows: only the partitions recorded for it when known,
        otherwise every partition, filtered by ``file_date``."""
        parts = self.drop_partitions(spec, file_date) if spec.partition_by else None
        df = self.read_partitions(spec, parts) if parts is not None else self.read(spec)
        return df.where(F.col("file_date") == F.lit(file_date))

    def upsert(self, spec: TableSpec, source: DataFrame, null_safe: bool = False,
               duplicates: str = "fail", parts: list | None = None,
               drop_date: str | None = None, placed: bool = False) -> None:
        """Merge ``source`` into the table by ``spec.keys``.

        A matched target row takes every source column, unmatched source rows
        are inserted, other rows stay; nothing is deleted.  With ``null_safe``
        NULL keys match NULL keys, otherwise a NULL key never matches.
        ``duplicates``: ``"fail"`` rejects any key carried by two source rows;
        ``"fail_if_existing"`` inserts them all when the key is new and
        rejects them when it already exists in the target; ``"checked"``
        trusts a caller that validated the source already.  Rejection happens
        before anything is written.  ``parts`` may name the partitions the
        source touches when the caller already knows them; ``placed`` is for
        a first load, see :meth:`overwrite`.  With
        ``drop_date`` the touched partitions are recorded for that drop, and
        rows that an earlier run of the same drop inserted are replaced, so a
        drop can be processed again from its start."""
        keys = list(spec.keys)
        source = source.select(*spec.columns)
        if spec.partition_by and parts is None and (drop_date or self.exists(spec)):
            parts = self.touched_partitions(spec, source)
        if not self.exists(spec):
            if duplicates == "fail":
                check_unique_keys(source, keys, null_safe)
            self.overwrite(spec, source, placed)
            if drop_date and spec.partition_by:
                self.record_drop(spec, drop_date, parts)
            return
        if spec.partition_by:
            if not parts:
                return
            target = self.read_partitions(spec, parts)
        else:
            target = self.read(spec)
        if duplicates == "fail":
            check_unique_keys(source, keys, null_safe)
        elif duplicates == "fail_if_existing":
            several = not source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").isEmpty()
            if drop_date:
                target = without_reinserted(target, source if several else None, keys, drop_date)
            if several:
                check_duplicates_are_new(source, target, keys, null_safe)
        merged = merge_all_columns(target, source, keys, null_safe)
        if spec.partition_by:
            self.replace_partitions(spec, merged)
            if drop_date:
                self.record_drop(spec, drop_date, parts)
        else:
            self._overwrite_via_stage(spec, merged)

    def merge_selected(self, spec: TableSpec, source: DataFrame, update_cols: Sequence[str],
                       insert_values: dict[str, Column], update_values: dict[str, Column],
                       checked: bool = False) -> None:
        """Merge that updates only ``update_cols`` (plus ``update_values``) of
        matched rows and inserts the rest with ``insert_values``; see
        :func:`merge_selected_columns`.  ``checked`` skips the key check for a
        source unique by construction."""
        keys = list(spec.keys)
        if not checked:
            check_unique_keys(source, keys, null_safe=False)
        if not self.exists(spec):
            self.overwrite(spec, source.withColumns(insert_values).select(*spec.columns))
            return
        parts = self.touched_partitions(spec, source) if spec.partition_by else None
        if spec.partition_by and not parts:
            return
        target = self.read_partitions(spec, parts) if spec.partition_by else self.read(spec)
        merged = merge_selected_columns(target, source, keys, update_cols,
                                        insert_values, update_values, spec.columns)
        if spec.partition_by:
            self.replace_partitions(spec, merged)
        else:
            self._overwrite_via_stage(spec, merged)

    def _overwrite_via_stage(self, spec: TableSpec, merged: DataFrame) -> None:
        """An unpartitioned table cannot be overwritten while it is being read,
        so the merged rows are first written to a staging copy."""
        import uuid
        stage = f"{self.root}/_staging/{spec.zone}_{spec.name}_{uuid.uuid4().hex[:12]}"
        merged.write.parquet(stage)
        staged = self.spark.read.schema(spec.schema).parquet(stage)
        self.overwrite(spec, staged)

    def count(self, spec: TableSpec) -> int:
        return self.read(spec).count() if self.exists(spec) else 0


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def check_unique_keys(source: DataFrame, keys: Sequence[str], null_safe: bool) -> None:
    """Fail when a key is NULL (unless NULLs are allowed to match) or when two
    different source rows share a key.  One aggregation over the source."""
    keys = list(keys)
    if not null_safe:
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        bad = source.where(null_key).limit(1).collect()
        if bad:
            raise MergeKeyError(f"NULL merge key in source: {bad[0].asDict()}")
    dup = (source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).limit(1).collect())
    if dup:
        raise MergeKeyError(f"several source rows share merge key {dup[0].asDict()}")


def check_duplicates_are_new(source: DataFrame, target: DataFrame, keys: Sequence[str],
                             null_safe: bool) -> None:
    """Source rows may share a key only when the key is absent from the target."""
    keys = list(keys)
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    dups = (source.where(nonnull).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).drop("_n"))
    tkeys = target.select(*keys).distinct()
    clash = dups.join(tkeys, _key_condition(dups, tkeys, keys, null_safe), "left_semi").limit(1).collect()
    if clash:
        raise MergeKeyError(f"several source rows match existing key {clash[0].asDict()}")


def without_reinserted(target: DataFrame, source: DataFrame | None, keys: Sequence[str],
                       drop_date: str) -> DataFrame:
    """``target`` without the rows stamped with the drop that ``source`` inserts
    once more: rows with a NULL key, and rows whose key several source rows share.
    Without a ``source``, no key is shared."""
    own = F.col("file_date").eqNullSafe(F.lit(drop_date))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    if source is None:
        return target.where(~(own & null_key))
    several = (source.groupBy(*[F.col(k).alias(f"_s_{k}") for k in keys])
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_s_{k}") for k in keys])
    return target.where(~(own & null_key)).join(several, own & same, "left_anti")


def _outer_merge(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool):
    """Full outer join of target and source on ``keys`` with every column
    prefixed (``_t_`` / ``_s_``) and presence flags ``_t`` and ``_s``.
    One shuffle per side; a target row matched by a source row meets it once."""
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_t"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_s"))
    cond = reduce(lambda a, b: a & b, [
        (F.col(f"_t_{k}").eqNullSafe(F.col(f"_s_{k}")) if null_safe
         else F.col(f"_t_{k}") == F.col(f"_s_{k}")) for k in keys])
    return t.join(s, cond, "full_outer")


def merge_all_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                      null_safe: bool = False) -> DataFrame:
    """MERGE semantics in one full outer join: a matched target row takes
    every source column (one output row per matching target row), unmatched
    target rows stay and unmatched source rows are inserted."""
    cols = source.columns
    j = _outer_merge(target.select(*cols), source, keys, null_safe)
    return j.select(*[F.when(F.col("_s").isNotNull(), F.col(f"_s_{c}"))
                      .otherwise(F.col(f"_t_{c}")).alias(c) for c in cols])


def merge_selected_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                           update_cols: Sequence[str], insert_values: dict[str, Column],
                           update_values: dict[str, Column], columns: Sequence[str]) -> DataFrame:
    """MERGE that updates only some columns of matched rows, in one full
    outer join.

    Matched rows take ``update_cols`` from the source (a NULL in the source is
    written as NULL: presence is decided by the join, not by ``coalesce``) and
    ``update_values``; every other column keeps the target value.  Unmatched
    source rows are inserted with ``insert_values``."""
    j = _outer_merge(target.select(*columns), source, keys, null_safe=False)
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    only_s = F.col("_t").isNull()
    out = []
    for c in columns:
        if c in update_values:
            expr = (F.when(matched, update_values[c]).when(only_s, insert_values.get(c, F.lit(None)))
                    .otherwise(F.col(f"_t_{c}")))
        elif c in insert_values:
            expr = F.when(only_s, insert_values[c]).otherwise(F.col(f"_t_{c}"))
        elif c in update_cols:
            expr = F.when(F.col("_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            expr = F.when(only_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        out.append(expr.cast(dict(target.dtypes)[c]).alias(c) if c in target.columns else expr.alias(c))
    return j.select(*out)
