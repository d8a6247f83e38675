"""Approximate statistics that stay mergeable across tasks.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries: each task builds a fixed-size sketch per group and only sketches
are shuffled, so the cost per group does not grow with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1 % keeps every
# estimate well inside a 5 % error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_day(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers (exact IDs, NULL not counted) and exact lines per day."""
    return sales.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_sales_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per coffee type (NULL sales left out)."""
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    return (sales.where(F.col("sales").isNotNull())
            .groupBy("coffee_type")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("coffee_type", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_utilization_quantiles(customers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of card utilisation per income category."""
    utilization = F.col("avg_utilization_ratio")
    q = F.percentile_approx("avg_utilization_ratio", [0.5, 0.9], accuracy)
    return (customers.where(utilization.isNotNull() & ~F.isnan(utilization))
            .groupBy("income_category")
            .agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
            .select("income_category", "customers", F.col("q")[0].alias("median"),
                    F.col("q")[1].alias("p90")))
