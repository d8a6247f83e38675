"""What differs between two deliveries of the same records, in whatever order they come.

Each record has a hash of all its columns, and sums of hashes don't depend on
order. Deliveries are compared top down: sums over buckets of records first,
and only buckets whose sums differ are opened, so that what two deliveries
have in common is read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Buckets of records; their numbers always fit a broadcast, and most stay closed when little has changed.
BUCKETS = 1 << 18
SEEDS = (1, 2)


def _canonical(field: T.StructField) -> Column:
    """Equal values alike to the last bit: 0.0 and -0.0 are equal."""
    column = F.col(field.name)
    is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
    return F.when(column == 0, F.lit(0.0)).otherwise(column) if is_float else column


def _hashes(fields: list[T.StructField]) -> list[Column]:
    """Two hashes of a record. Hashing skips nulls, so where they are is hashed too."""
    parts = [part for f in fields for part in (F.col(f.name).isNull(), F.col(f.name))]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"hash{seed}") for seed in SEEDS]


def _signed(records: DataFrame, sign: int) -> DataFrame:
    fields = records.schema.fields
    rows = records.select(*(_canonical(f).alias(f.name) for f in fields))
    rows = rows.select("*", *_hashes(fields), F.lit(sign).alias("sign"))
    # Never null, so the optimiser doesn't derive conditions on all columns from a join on it.
    return rows.withColumn("bucket", F.col("hash1").bitwiseAND(F.lit(BUCKETS - 1)))


def differing_buckets(both: DataFrame) -> DataFrame:
    """Buckets whose records differ between the deliveries; a sum per bucket and task is moved.

    Both sums of 64-bit hashes have to agree, so records that differ stay hidden with a
    probability of about 2**-128 only.
    """
    sums = [F.sum(F.col(f"hash{seed}").cast("decimal(38,0)") * F.col("sign")).alias(f"sum{seed}")
            for seed in SEEDS]
    return both.groupBy("bucket").agg(*sums, F.sum("sign").alias("rows")).filter(
        "sum1 != 0 or sum2 != 0 or rows != 0").select("bucket")


def differing_records(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Every distinct record whose number of copies differs, with both numbers.

    Both deliveries have the same columns. Nulls are equal to each other, and
    so are 0.0 and -0.0; texts are compared exactly.
    """
    both = _signed(earlier, -1).unionByName(_signed(later, 1))
    opened = both.join(F.broadcast(differing_buckets(both)), "bucket", "left_semi")
    return (opened.groupBy(*earlier.columns).agg(
        F.count_if(F.col("sign") < 0).alias("earlier_copies"),
        F.count_if(F.col("sign") > 0).alias("later_copies"))
        .filter("earlier_copies != later_copies"))
