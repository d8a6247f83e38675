"""Datasets about the customers behind the coffee order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.values import strip_space

CUSTOMER_FIELDS = ("customer_name", "email", "country")


def coffee_customers(raw_coffee: DataFrame) -> DataFrame:
    """One row per customer with the name, email and country most of its lines state.

    Surrounding white space is removed, emails are put in lower case, and blank
    values count as missing; a missing value is never chosen. Ties go to the
    least value. Lines are counted per distinct value first, so that the largest
    customer is spread over the tasks.
    """
    def clean(name):
        value = F.nullif(strip_space(F.col(name)), F.lit(""))
        return (F.lower(value) if name == "email" else value).alias(name)

    lines = (raw_coffee.select(clean("customer_id"), *[clean(f) for f in CUSTOMER_FIELDS])
             .where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", *CUSTOMER_FIELDS).agg(F.count(F.lit(1)).alias("lines")))
    stated = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in CUSTOMER_FIELDS])
    votes = (lines.select("customer_id", "lines", F.inline(stated))
             .groupBy("customer_id", "field", "value").agg(F.sum("lines").alias("lines")))

    def usual(field):
        vote = F.struct((-F.col("lines")).alias("rank"), "value")
        chosen = (F.col("field") == field) & F.col("value").isNotNull()
        return F.min(F.when(chosen, vote))["value"].alias(field)

    return votes.groupBy("customer_id").agg(*[usual(f) for f in CUSTOMER_FIELDS])


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """How many customers of each first month bought again in each later month.

    A customer's state is its set of months, which the time span bounds.
    """
    months = (sales.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = (months.groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers")))
    cohorts = (counted.where(F.col("months_since") == 0)
               .select("cohort_month", F.col("customers").alias("cohort_size")))
    return (counted.join(cohorts, "cohort_month")
            .select("cohort_month", "months_since", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention_rate")))
