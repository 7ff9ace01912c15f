"""Running aggregates per entity that stay balanced when one entity is huge.

A plain ``Window.partitionBy(driver)`` sends every row of a driver to one
task; a driver who starts nearly every race then holds a large share of the
table.  These helpers split each entity's rows into ordered chunks (for
example seasons), compute the running value inside each chunk, and add the
total of all earlier chunks, taken from a small per-(entity, chunk) table.
The chunk column must be monotone with the order within an entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, entity: Sequence[str], chunk: str, order: Sequence[str],
                value: Column, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the entity's rows up to and
    including this one in ``order``.  Equal to a whole-entity window, but no
    task holds more than one (entity, chunk).

    The input is shuffled once, by (entity, chunk): both the running sum and
    the chunk total are windows over that partitioning, the per-chunk totals
    are taken from it without another shuffle, and only that small table of
    totals moves again to become offsets."""
    entity = list(entity)
    part = Window.partitionBy(*entity, chunk)
    local_w = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = (df.withColumn("_v", value)
                  .withColumn("_local", F.sum("_v").over(local_w))
                  .withColumn("_chunk_total", F.sum("_v").over(part)))
    totals = with_local.select(*entity, chunk, "_chunk_total").dropDuplicates([*entity, chunk])
    offset_w = (Window.partitionBy(*entity).orderBy(chunk)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*entity, chunk, F.coalesce(F.sum("_chunk_total").over(offset_w),
                                                       F.lit(0)).alias("_offset"))
    joined = with_local.join(offsets, [*entity, chunk], "inner")
    return (joined.withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_v", "_local", "_offset", "_chunk_total"))


def sequence_number(df: DataFrame, entity: Sequence[str], chunk: str, order: Sequence[str],
                    out: str = "seq") -> DataFrame:
    """1-based position of each row within its entity in ``order``."""
    return running_sum(df, entity, chunk, order, F.lit(1).cast("bigint"), out)


def trailing_mean(df: DataFrame, entity: Sequence[str], seq: str, value: Column,
                  width: int, mean_out: str, count_out: str) -> DataFrame:
    """Mean of ``value`` over each row and up to ``width - 1`` rows before it
    (by the dense ``seq`` column) of the same entity.

    Every row is sent to the ``width`` windows it belongs to and joined on
    (entity, seq), so the work is balanced by sequence, not by entity, and the
    mean is computed exactly from the values, not from differences of sums."""
    entity = list(entity)
    contrib = (df.select(*entity, F.col(seq).alias("_src"), value.alias("_v"))
               .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
               .withColumn(seq, F.col("_src") + F.col("_k")))
    agg = contrib.groupBy(*entity, seq).agg(F.avg("_v").alias(mean_out),
                                            F.count(F.lit(1)).cast("int").alias(count_out))
    return df.join(agg, [*entity, seq], "inner")
