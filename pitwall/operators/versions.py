"""Pick the current version of each fact from an archive of drops.

An archive keeps every drop, so one natural key may appear in several drops
(late corrections) and several times within one drop (exact copies).  These
helpers keep one row per key with ``groupBy`` + ``max_by``: the aggregate is
computed partially on each map task before the shuffle, so a key repeated
millions of times costs one row of shuffle per task, not one per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_max_by(df: DataFrame, keys: Sequence[str], order: Column,
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` value.

    ``order`` may be a struct, compared field by field.  ``columns`` limits the
    carried payload (and so the Parquet columns read) to what callers need."""
    payload = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])


def current_results(results: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current result of each (raceId, driverId), both non-null: the rows of its
    latest ``file_date`` and, among them, the lowest ``resultId``."""
    cols = list(columns or results.columns)
    for needed in ("resultId", "file_date"):
        if needed not in cols:
            cols.append(needed)
    valid = results.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
    order = F.struct(F.col("file_date"), (-F.col("resultId")).alias("neg_id"))
    return keep_max_by(valid, ["raceId", "driverId"], order, cols)


def current_laps(lap_times: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Timed laps with non-null driverId, lap and milliseconds; one row per
    (raceId, driverId, lap) from its latest ``file_date`` (copies count once)."""
    valid = lap_times.where(F.col("driverId").isNotNull() & F.col("lap").isNotNull()
                            & F.col("milliseconds").isNotNull())
    cols = list(columns or lap_times.columns)
    if "file_date" not in cols:
        cols.append("file_date")
    return keep_max_by(valid, ["raceId", "driverId", "lap"], F.col("file_date"), cols)


def current_stops(pit_stops: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pit stops with non-null driverId and milliseconds; one row per
    (raceId, driverId, stop) from its latest ``file_date``."""
    valid = pit_stops.where(F.col("driverId").isNotNull() & F.col("milliseconds").isNotNull())
    cols = list(columns or pit_stops.columns)
    if "file_date" not in cols:
        cols.append("file_date")
    return keep_max_by(valid, ["raceId", "driverId", "stop"], F.col("file_date"), cols)


def current_qualifying(qualifying: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per qualifyId from its latest ``file_date`` (copies count once)."""
    cols = list(columns or qualifying.columns)
    if "file_date" not in cols:
        cols.append("file_date")
    return keep_max_by(qualifying, ["qualifyId"], F.col("file_date"), cols)


def lowest_per_key(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per ``keys`` (NULL is one value): the row with the lowest ``by``.

    A repeatable survivor, unlike ``dropDuplicates`` which keeps any row."""
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.col(by)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*df.columns)


def with_race(df: DataFrame, races: DataFrame, columns: Sequence[str] = ("year", "date")) -> DataFrame:
    """Attach race attributes; rows whose raceId has no race are left out.

    An ordinary equi-join: Catalyst broadcasts the races side only while its
    measured size stays under the broadcast threshold, and AQE re-plans from
    runtime sizes, so no hint pins a growing table in memory."""
    dims = races.select("raceId", *columns)
    return df.join(dims, "raceId", "inner")
