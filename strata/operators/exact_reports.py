"""Sales reports from exact sums, which can be stored and changed later.

The sums of a group hold one row per measure and bin of exponents. Lines that
are withdrawn count as minus one, and since sums are exact they leave no trace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.exact_sums import exponent_bin, rounded, whole_parts
from strata.operators.business import DAILY_REPORT_KEYS
from strata.session import ship_package

MEASURES = ("sales", "unit_price")
SUMS = ("lines", "units", "rest")


def signed_sums(sales: DataFrame, keys: tuple[str, ...], sign: int = 1) -> DataFrame:
    """Exact sums of curated sales lines per group; ``sign`` -1 takes the lines away."""
    values = sales.select(*keys, F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in MEASURES)))
        .alias("line")).select(*keys, "line.*").withColumn("exponents", exponent_bin(F.col("value")))
    units, rest = whole_parts(F.col("value"), F.col("exponents"))
    return (values.select(*keys, "measure", "exponents", units.alias("units"), rest.alias("rest"))
            .groupBy(*keys, "measure", "exponents").agg(
                (F.count("*") * sign).alias("lines"),
                *((F.sum(F.col(name).cast("decimal(38,0)")) * sign).cast("decimal(38,0)").alias(name)
                  for name in ("units", "rest"))))


def add_sums(parts: list[DataFrame], keys: tuple[str, ...]) -> DataFrame:
    """One set of sums from several; bins where nothing is left go."""
    added = reduce(DataFrame.unionByName, parts).groupBy(*keys, "measure", "exponents").agg(
        *(F.sum(name).cast("long" if name == "lines" else "decimal(38,0)").alias(name) for name in SUMS))
    return added.filter(" or ".join(f"{name} != 0" for name in SUMS))


def totals(sums: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Group, lines, total_sales and avg_price of every group that has lines."""
    ship_package(sums.sparkSession)
    total = F.udf(lambda bins: rounded(bins or [], mean=False), "double")
    mean = F.udf(lambda bins: rounded(bins or [], mean=True), "double")
    bins = {name: F.collect_list(F.when(F.col("measure") == name, F.struct("exponents", *SUMS))).alias(name)
            for name in MEASURES}  # at most some seventy bins each
    return (sums.groupBy(*keys).agg(
        F.sum(F.when(F.col("measure") == "sales", F.col("lines"))).alias("lines"), *bins.values())
        .filter("lines > 0")
        .select(*keys, "lines", total("sales").alias("total_sales"), mean("unit_price").alias("avg_price")))


def sales_totals(sales: DataFrame) -> DataFrame:
    """Lines, total sales and mean price per coffee type, the same to the last bit on every run."""
    return totals(signed_sums(sales, ("coffee_type",)), ("coffee_type",))


def daily_report(sums: DataFrame) -> DataFrame:
    """The daily sales report from stored sums."""
    return totals(sums, DAILY_REPORT_KEYS).select(
        *DAILY_REPORT_KEYS, "total_sales", F.col("lines").alias("transaction_count"), "avg_price")
