"""Connected components of a graph whose nodes and links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_dir


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
                 .first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of the links (a, b).

    Each pass links every neighbour of a node to the smallest one around it,
    first the larger neighbours and then the smaller ones, until all links
    lead straight to the smallest node. The number of passes follows the
    logarithm of the number of nodes. Each pass is stored in the shared folder.
    """
    folder = new_work_dir(spark, "components")
    links = (links.filter("a != b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    links.write.parquet(f"{folder}/0")
    links, passes = spark.read.parquet(f"{folder}/0"), 0
    before = _summary(links)
    while True:
        passes += 1
        around = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = around.groupBy("node").agg(
            F.min(F.least("node", "other")).alias("smallest"))
        larger = (around.join(smallest, "node").filter("other > node")
                  .select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("smallest"))
        linked = larger.join(lowest, "high")
        (linked.select(F.explode(F.array("high", "low")).alias("high"),
                       F.col("smallest").alias("low"))
         .filter("high != low").distinct().write.parquet(f"{folder}/{passes}"))
        links = spark.read.parquet(f"{folder}/{passes}")
        after = _summary(links)
        if after == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = after
