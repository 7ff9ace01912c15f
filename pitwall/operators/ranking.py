"""A global rank computed across tasks.

``rank() OVER (ORDER BY x)`` without a partition moves every row into one
task.  Here rows are range-partitioned by the ranking value (equal values
land in the same partition, partitions are in value order), ranked within
their partition, and shifted by the number of rows in earlier partitions,
taken from a table with one row per partition.  The range-partitioned rows
are checkpointed first, so the partition a row is ranked in and the
partition sizes come from one and the same split (a range split is chosen
from a sample and could differ between two evaluations).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import shared_dir


def global_rank(df: DataFrame, order: Column, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``rank()`` by ``order`` over the whole DataFrame (ties
    share a rank and leave a gap).  ``order`` is a sort expression such as
    ``F.col("avg").desc()``."""
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, order).checkpoint(eager=True)
              .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_part").orderBy(order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, "_part")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_off"))


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``rank()`` by ``order`` within each group (NULLs are one group), without moving a group into one task.

    Rows are range-partitioned by group and order, so a large group spans several neighbouring partitions; a row's rank is its
    rank within its partition plus the group's rows in earlier ones."""
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *groups, *order).checkpoint().withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_part", *groups).orderBy(*order)))
    sizes = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{g}") for g in groups],
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    same = F.col("_part") == F.col("_o_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return local.join(offsets, same).select(*df.columns, (F.col("_off") + F.col("_local")).cast("int").alias(out))
