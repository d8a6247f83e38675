"""Global ranks without a single-task window.

`Window.orderBy` with no partitioning moves every row into one task. Here the
rows are range-partitioned and sorted by Spark, each row gets its position
inside its partition, and a per-partition offset (one small row per
partition) turns it into a global rank. The sorted rows are stored first, so
positions and partition sizes come from one and the same sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, *order: Column, name: str = "rank",
                total_name: str | None = None) -> DataFrame:
    """Adds `name`: 1..n in the given order (ties in any order), computed distributed.

    With `total_name`, every row also carries n, taken from the same small
    per-partition table rather than from a join with a separate count.
    """
    ids = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ids = (ids.withColumn("_part", F.shiftright(F.col("_row_id"), _ROW_BITS))
           .withColumn("_pos", F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    folder = new_work_dir(df.sparkSession, "ranked")
    ids.write.parquet(folder)
    ids = df.sparkSession.read.parquet(folder)
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the window over it is tiny by construction.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"))
    ranked = ids.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
    if total_name:
        ranked = ranked.withColumn(total_name, F.col("_total"))
    return ranked.drop("_row_id", "_part", "_pos", "_offset", "_total")


def equal_groups(rank: Column, total: Column, groups: int) -> Column:
    """Group 1..groups of a 1-based rank: sizes differ by at most one, larger first."""
    base = F.floor(total / groups)
    larger = total - base * groups  # this many groups hold base + 1 rows
    cut = larger * (base + 1)
    return F.when(rank <= cut, F.floor((rank - 1) / (base + 1)) + 1) \
        .otherwise(larger + F.floor((rank - cut - 1) / base) + 1).cast("int")
