"""Joins by time: the latest earlier row of another table, and pairs of overlapping spans."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import shared_dir


def latest_before(left: DataFrame, right: DataFrame, by: Sequence[str], at: str, values: Sequence[str],
                  tie: str, partitions: int | None = None) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the row of ``right`` with equal ``by`` columns and the latest ``at``
    strictly before its own; of several at that time, the one with the highest ``tie``. Without such a row, and for a null
    key or time, the values are null. ``values`` must not be columns of ``left``.

    Both tables are merged in the order of key and time and scanned once, range by range. A key that fills many ranges is
    spread over as many tasks: each range hands on one row per key, the last of ``right``, to those behind it."""
    by = list(by)
    shared_dir(left.sparkSession)
    count = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = right.where(" and ".join(f"{c} is not null" for c in [*by, at]))
    events = left.select(*by, F.col(at).alias("_at"), F.lit(0).alias("_side"), F.struct(*left.columns).alias("_left")).unionByName(
        known.select(*by, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.col(tie).alias("_tie"), F.struct(*values).alias("_right")),
        allowMissingColumns=True)
    order = ["_at", "_side", "_tie"]
    # Which range a row is in is chosen from a sample, so it is settled before anything relies on it.
    ranges = events.repartitionByRange(count, *by, *order).checkpoint().withColumn("_range", F.spark_partition_id())
    last = ranges.groupBy("_range", *by).agg(F.max_by("_right", F.when(F.col("_side") == 1, F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = last.select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col("_range").alias("_k_range"),
                            F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = ranges.withColumn("_own", F.last("_right", ignorenulls=True).over(within)).where(F.col("_side") == 0)
    same = F.col("_range") == F.col("_k_range")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    found = F.coalesce("_own", "_before")
    return scanned.join(handed_on, same).select("_left.*", *[found[v].alias(v) for v in values])


def overlapping_pairs(spans: DataFrame, by: Sequence[str], start: str, end: str, width: int,
                      pair: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs of rows with equal ``by`` columns whose spans from ``start`` to ``end`` (integers, both included) have a point in
    common: structs ``a`` and ``b``. ``pair`` says which rows to pair, given both, and must tell the two orders of a pair apart.

    Spans are cut at multiples of ``width`` and meet only others in the same bin, so two spans far apart are never compared. A
    pair that shares several bins is reported in the first of them."""
    bin_of = lambda c: F.floor(F.col(c) / width).cast("bigint")
    cut = (spans.where(F.col(start) <= F.col(end))
           .select(*by, F.struct(*spans.columns).alias("row"), bin_of(start).alias("first"),
                   F.explode(F.sequence(bin_of(start), bin_of(end))).alias("bin")))
    a = cut.select(*by, "bin", F.col("row").alias("a"), F.col("first").alias("first_a"))
    b = cut.select(*by, "bin", F.col("row").alias("b"), F.col("first").alias("first_b"))
    x, y = F.col("a"), F.col("b")
    return (a.join(b, [*by, "bin"])
            .where((F.col("bin") == F.greatest("first_a", "first_b")) & (x[start] <= y[end]) & (y[start] <= x[end]) & pair(x, y))
            .select("a", "b"))
