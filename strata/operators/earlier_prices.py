"""Missing unit prices filled with what the product last cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.products import line_sales

#: Raw columns that curated sales lines have to keep, under these names.
KEPT_COLUMNS = {"product_id": "product_id", "quantity": "quantity", "delivered_price": "unit_price"}


def prices_before(sales: DataFrame) -> DataFrame:
    """earlier_price per product and day of sale: the last positive price of an earlier day.

    Days are summed up before their order matters, so a product's history has
    one row a day, however many lines it sells.
    """
    price = F.col("delivered_price")
    days = (sales.where(F.col("product_id").isNotNull()).groupBy("product_id", "order_date")
            .agg(F.max(F.when(price > 0, price)).alias("price")))
    earlier = (Window.partitionBy("product_id").orderBy("order_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (days.select("product_id", "order_date",
                        F.last("price", ignorenulls=True).over(earlier).alias("earlier_price"))
            .where(F.col("earlier_price").isNotNull()))


def impute_prices_as_of(sales: DataFrame) -> DataFrame:
    """Curated sales lines with missing prices taken from the product's past.

    `sales` are curated lines that keep `KEPT_COLUMNS`. A delivered price stays.
    A missing one becomes the product's last earlier price, or the default
    price where there is none. Only lines that need a price are joined.
    """
    searched = F.col("delivered_price").isNull() & F.col("product_id").isNotNull()
    filled = sales.where(searched).join(prices_before(sales), ["product_id", "order_date"], "left")
    others = sales.where(~searched).withColumn("earlier_price", F.lit(None).cast("double"))
    price = F.coalesce("delivered_price", "earlier_price", "unit_price")
    source = (F.when(F.col("delivered_price").isNotNull(), "delivered")
              .when(F.col("earlier_price").isNotNull(), "earlier").otherwise("default"))
    return filled.unionByName(others).select(
        "order_id", "order_date", "customer_id", "product_id", price.alias("unit_price"),
        line_sales(price, F.col("quantity")).alias("sales"), source.alias("price_source"))
