"""Products that are often bought in one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.values import UNICODE_SPACE
from strata.session import new_work_dir

#: A set counts as frequent in this many orders, and in this share of all orders.
LEAST_ORDERS = 5
LEAST_SHARE = 5000


def plain_product(product_id: Column) -> Column:
    """The product code without white space and hyphens, in upper case; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(product_id, f"{UNICODE_SPACE}|-", "")), F.lit(""))


def bought_together(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """Sets of two or more products in at least 5 orders and one order in 5000.

    `sales` are curated lines that keep product_id. An order holds a product
    once, however many lines name it. Lift is how much more often the set is
    bought than if its products were chosen independently. Sets grow from
    frequent ones only, in trees that are spread over the tasks.
    """
    folder = new_work_dir(spark, "baskets")
    (sales.select("order_id", plain_product(F.col("product_id")).alias("product"))
     .where(F.col("product").isNotNull()).distinct()
     .groupBy("order_id").agg(F.collect_list("product").alias("items"))
     .select("items").write.parquet(f"{folder}/orders"))
    orders = spark.read.parquet(f"{folder}/orders")
    total = orders.count()
    least = max(LEAST_ORDERS, -(-total // LEAST_SHARE))
    # Half an order less, so that rounding the share back to orders gives `least`.
    share = min(1.0, (least - 0.5) / max(total, 1))
    FPGrowth(minSupport=share).fit(orders).freqItemsets.where(F.col("freq") >= least).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    shares = (sets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("product"), (F.col("freq") / total).alias("share")))
    return (sets.where(F.size("items") > 1)
            .select(F.array_join(F.array_sort("items"), " ").alias("products"),
                    F.size("items").alias("product_count"), F.col("freq").alias("orders"),
                    F.explode("items").alias("product"))
            .join(shares, "product")
            .groupBy("products", "product_count", "orders").agg(F.product("share").alias("by_chance"))
            .select("products", "product_count", "orders", (F.col("orders") / total).alias("support"),
                    (F.col("orders") / total / F.col("by_chance")).alias("lift")))
