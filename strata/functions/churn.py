"""Churn rules: the churn flag from the attrition label and the risk tier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one label that means the customer stayed; every other value is churn.
RETAINED_LABEL = "Existing Customer"

# Risk tiers, first match wins: utilisation below HIGH_RISK_UTILIZATION with more
# than HIGH_RISK_INACTIVE_MONTHS inactive months is high; below
# MEDIUM_RISK_UTILIZATION is medium; anything else, NULL included, is low.
HIGH_RISK_UTILIZATION = 0.1
HIGH_RISK_INACTIVE_MONTHS = 2
MEDIUM_RISK_UTILIZATION = 0.2
HIGH_RISK, MEDIUM_RISK, LOW_RISK = "High Risk", "Medium Risk", "Low Risk"
# From the lowest tier to the highest.
RISK_ORDER = (LOW_RISK, MEDIUM_RISK, HIGH_RISK)


def churn_flag(attrition_flag: Column) -> Column:
    """0 only for exactly the retained label; NULL and other spellings give 1."""
    return F.when(attrition_flag == F.lit(RETAINED_LABEL), F.lit(0)).otherwise(F.lit(1)).cast("int")


def risk_level_sql(utilization: str = "avg_utilization_ratio",
                   inactive_months: str = "months_inactive_12_mon",
                   high_utilization: float = HIGH_RISK_UTILIZATION,
                   high_inactive_months: int = HIGH_RISK_INACTIVE_MONTHS,
                   medium_utilization: float = MEDIUM_RISK_UTILIZATION) -> str:
    """The tier as SQL text, shared by DataFrame code and the catalog view."""
    return (
        f"CASE WHEN {utilization} < {high_utilization!r} AND {inactive_months} > {high_inactive_months} "
        f"THEN '{HIGH_RISK}' WHEN {utilization} < {medium_utilization!r} THEN '{MEDIUM_RISK}' "
        f"ELSE '{LOW_RISK}' END")


def risk_level(**thresholds) -> Column:
    """Strict comparisons; a NULL operand makes its test false."""
    return F.expr(risk_level_sql(**thresholds))
