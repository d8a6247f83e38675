"""Business (gold) datasets. Each is defined once as SQL text, used both by
DataFrame code and by the catalog view, so the two cannot drift apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.churn import risk_level_sql

# Daily sales per coffee type: lines are counted (not orders), the mean price
# is not weighted by quantity, a NULL sales value is counted but not summed.
DAILY_REPORT_KEYS = ("order_date", "coffee_type")
DAILY_REPORT_MEASURES = (
    ("total_sales", "SUM(sales)"),
    ("transaction_count", "COUNT(*)"),
    ("avg_price", "AVG(unit_price)"),
)

CHURN_RISK_COLUMNS = ("clientnum", "customer_age", "income_category", "total_trans_ct",
                      "avg_utilization_ratio")


def daily_sales_report_sql(sales_table: str) -> str:
    keys = ", ".join(DAILY_REPORT_KEYS)
    measures = ", ".join(f"{expr} AS {name}" for name, expr in DAILY_REPORT_MEASURES)
    return f"SELECT {keys}, {measures} FROM {sales_table} GROUP BY {keys}"


def customer_churn_risk_sql(customers_table: str) -> str:
    columns = ", ".join(CHURN_RISK_COLUMNS)
    return f"SELECT {columns}, {risk_level_sql()} AS churn_risk_level FROM {customers_table}"


def daily_sales_report(sales: DataFrame) -> DataFrame:
    """One row per (order_date, coffee_type) with at least one line; one shuffle."""
    return sales.groupBy(*DAILY_REPORT_KEYS).agg(
        *[F.expr(expr).alias(name) for name, expr in DAILY_REPORT_MEASURES])


def customer_churn_risk(customers: DataFrame) -> DataFrame:
    """Every curated customer row with its churn risk tier; no shuffle."""
    return customers.select(*CHURN_RISK_COLUMNS,
                            F.expr(risk_level_sql()).alias("churn_risk_level"))
