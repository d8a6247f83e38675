"""Reports over curated bank customers and the delivered attrition labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.churn import churn_flag, risk_level


def _with_risk(customers: DataFrame) -> DataFrame:
    return customers.withColumn("churn_risk_level", risk_level())


def _churned():
    return F.count_if(F.col("is_churned") == 1)


def churn_risk_summary(customers: DataFrame) -> DataFrame:
    """Rows, churned rows and mean utilisation per (risk tier, income category)."""
    return (_with_risk(customers)
            .groupBy("churn_risk_level", "income_category")
            .agg(F.count(F.lit(1)).alias("customers"), _churned().alias("churned"),
                 F.avg("avg_utilization_ratio").alias("avg_utilization_ratio")))


def churn_rate_by_segment(customers: DataFrame) -> DataFrame:
    """Churn rate per (card category, income category), labels compared exactly."""
    return (customers.groupBy("card_category", "income_category")
            .agg(F.count(F.lit(1)).alias("customers"), _churned().alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def risk_tier_vs_churn(customers: DataFrame) -> DataFrame:
    """Rows per (risk tier, churn flag): how the rule-based tier meets actual churn."""
    return (_with_risk(customers).groupBy("churn_risk_level", "is_churned")
            .agg(F.count(F.lit(1)).alias("customers")))


def churn_flag_values(bank: DataFrame) -> DataFrame:
    """Each distinct attrition label (exact, NULL as one), its churn flag and row count."""
    return (bank.groupBy("attrition_flag").agg(F.count(F.lit(1)).alias("rows"))
            .select("attrition_flag", churn_flag(F.col("attrition_flag")).alias("is_churned"), "rows"))


def churn_survival_curve(customers: DataFrame) -> DataFrame:
    """Share of clients still present after each month on book, per card category.

    A product-limit estimate: clients who have not left count as at risk up to
    their last known month and say nothing about later ones. Clients are summed
    up per month first, so each category has one row a month to put in order.
    """
    clients = (customers.where(F.col("months_on_book").isNotNull())
               .groupBy("card_category", "clientnum")
               .agg(F.max("months_on_book").alias("months_on_book"), F.max("is_churned").alias("is_churned")))
    months = (clients.groupBy("card_category", "months_on_book")
              .agg(F.count(F.lit(1)).alias("clients"), _churned().alias("churned")))
    category = Window.partitionBy("card_category").orderBy("months_on_book")
    so_far = category.rowsBetween(Window.unboundedPreceding, 0)
    onward = category.rowsBetween(0, Window.unboundedFollowing)
    return (months.withColumn("at_risk", F.sum("clients").over(onward))
            .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far))
            .select("card_category", "months_on_book", "at_risk", "churned", "survival"))
