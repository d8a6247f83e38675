"""Reports over curated coffee sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import products
from strata.functions.values import strip_space
from strata.operators.business import DAILY_REPORT_MEASURES


def _report_measures():
    return [F.expr(expr).alias(name) for name, expr in DAILY_REPORT_MEASURES]


def sales_by_product_attributes(sales: DataFrame) -> DataFrame:
    """Lines, total sales and mean unit price per (coffee_type, roast_type, size)."""
    return sales.groupBy("coffee_type", "roast_type", "size").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("total_sales"),
        F.avg("unit_price").alias("avg_price"),
    )


def monthly_sales_by_coffee_type(sales: DataFrame) -> DataFrame:
    """The daily report's measures per calendar month (its first day) and type."""
    return (sales.withColumn("month", F.trunc("order_date", "month"))
            .groupBy("month", "coffee_type").agg(*_report_measures()))


def customer_sales_totals(sales: DataFrame) -> DataFrame:
    """Per customer ID (exact, NULL as one row): lines, distinct orders, sales, date span.

    The distinct order count is planned as a two-level aggregation keyed by
    (customer, order) first, so one very large customer is spread over tasks.
    """
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales").alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_customers_by_sales(sales: DataFrame, top: int = 10) -> DataFrame:
    """The `top` customers by total sales, ties by customer ID in byte order.

    Runs as a per-partition top-k followed by a merge of `top` rows per task;
    only the winners reach the final ranking.
    """
    totals = (sales.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("lines"))
              .where(F.col("total_sales").isNotNull()))
    order = [F.col("total_sales").desc(), F.col("customer_id").asc()]
    best = totals.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "total_sales", "lines")


def price_imputation_summary(raw_coffee: DataFrame) -> DataFrame:
    """Per decoded coffee type over the lines curated keeps: imputed and non-positive prices."""
    kept = raw_coffee.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    price = F.col("unit_price")
    return (kept.withColumn("coffee_type", products.coffee_type(F.col("product_id")))
            .groupBy("coffee_type")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(price.isNull() | F.isnan(price)).alias("imputed_lines"),
                 F.count_if(price.isNotNull() & ~F.isnan(price) & (price <= 0))
                 .alias("nonpositive_price_lines"))
            .select("coffee_type", "lines", "imputed_lines",
                    (F.col("imputed_lines") / F.col("lines")).alias("imputed_share"),
                    "nonpositive_price_lines"))


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Sales per country, ignoring case and surrounding white space.

    `sales` carries each line's country as written. `spellings` and
    `main_spelling_lines` show how far the spellings would split the group.
    """
    per_spelling = (sales.groupBy("country")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")))
    return (per_spelling.groupBy(F.lower(strip_space(F.col("country"))).alias("country"))
            .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("total_sales"),
                 F.count(F.lit(1)).alias("spellings"), F.max("lines").alias("main_spelling_lines")))


def workbook_sales_reconciliation(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per month, the line totals typed in the workbooks against the computed ones.

    A line differs if the two are more than `tolerance` apart or one is missing.
    """
    typed, computed = F.col("workbook_sales"), F.col("sales")
    differs = F.coalesce(F.abs(typed - computed) > tolerance, typed.isNull() != computed.isNull())
    return (sales.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(typed).alias("workbook_sales"),
                 F.sum(computed).alias("total_sales"), F.count_if(differs).alias("differing_lines")))
