"""Shards of bounded size by extendible hashing.

A document's shard is named by the first bits of its hash. The directory
starts with one bucket; only a bucket above the byte limit is split on another
bit. Sizes are summed over eight further bits at a time, so a pass over the
narrow (hash, bytes) rows of what is still too large serves eight splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_dir

BITS = 64
BITS_A_PASS = 8


def assign_shards(spark: SparkSession, docs: DataFrame, byte_limit: int) -> DataFrame:
    """doc_id, text_bytes, shard, shard_bytes, shard_rows of every row of ``docs``.

    ``shard`` is a string of hash bits, empty where all fits into one shard;
    no shard is the beginning of another. ``docs`` has doc_id and text; a null
    text has no bytes. A shard is above ``byte_limit`` only where one document
    is, or rows that repeat doc_id and text are together: these have the same hash.
    """
    folder = new_work_dir(spark, "shards")
    hashed = F.lpad(F.bin(F.xxhash64("doc_id", "text")), BITS, "0")
    docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                .alias("text_bytes"), hashed.alias("hash_bits")).write.parquet(f"{folder}/rows-0")
    found, depth = [], 0
    while True:
        rows = spark.read.parquet(f"{folder}/rows-{depth}")
        deeper = depth + BITS_A_PASS
        cells = rows.groupBy(F.substring("hash_bits", 1, deeper).alias("cell")).agg(
            F.sum("text_bytes").alias("bytes"), F.count("*").alias("rows"),
            F.min("hash_bits").alias("least"), F.max("hash_bits").alias("most"))
        buckets = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(deeper)))
                               .alias("depth")).withColumn(
            "shard", F.col("cell").substr(F.lit(1), F.col("depth")))
        whole = buckets.groupBy("shard").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"),
            F.min("least").alias("least"), F.max("most").alias("most"))
        whole = whole.filter((F.col("shard_bytes") <= byte_limit) | (F.col("least") == F.col("most")))
        shards = buckets.select("cell", "shard").join(whole, "shard").groupBy("cell").agg(
            F.min(F.struct(F.length("shard"), "shard", "shard_bytes", "shard_rows")).alias("first"))
        shards = shards.select("cell", "first.shard", "first.shard_bytes", "first.shard_rows")
        placed = rows.withColumn("cell", F.substring("hash_bits", 1, deeper)).join(
            shards, "cell", "left")
        placed.write.parquet(f"{folder}/placed-{depth}")
        placed = spark.read.parquet(f"{folder}/placed-{depth}")
        found.append(placed.filter("shard is not null").select(
            "doc_id", "text_bytes", "shard", "shard_bytes", "shard_rows"))
        larger = placed.filter("shard is null")
        if larger.isEmpty():
            break
        larger.select(rows.columns).write.parquet(f"{folder}/rows-{deeper}")
        depth = deeper
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def write_shards(spark: SparkSession, docs: DataFrame, folder: str, byte_limit: int) -> None:
    """Write the documents, whose doc_id is unique, with a folder for each shard."""
    shards = assign_shards(spark, docs, byte_limit).select("doc_id", "shard")
    (docs.join(shards, "doc_id").withColumn("shard", F.concat(F.lit("bits-"), "shard"))
     .repartition("shard").write.partitionBy("shard").parquet(folder))
