"""Curated (silver) datasets derived from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import products
from strata.functions.churn import churn_flag
from strata.schemas import RAW_BANK_SCHEMA

FIXED_LAYOUT = "fixed"
DELIMITED_LAYOUT = "delimited"


def bank_customers(raw_bank: DataFrame) -> DataFrame:
    """Every raw bank row; `is_churned` takes the place of `attrition_flag`."""
    columns = []
    for field in RAW_BANK_SCHEMA.fields:
        if field.name == "attrition_flag":
            columns.append(churn_flag(F.col("attrition_flag")).alias("is_churned"))
        else:
            columns.append(F.col(field.name))
    return raw_bank.select(*columns)


def update_customers(customers: DataFrame, later: DataFrame) -> DataFrame:
    """Curated customers with every client of `later` replaced by the rows there.

    Rows without a client number count as one client. Repeated rows stay as
    the delivery they come from holds them.
    """
    replaced = later.select(F.col("clientnum").alias("_client"))
    kept = customers.join(replaced, F.col("clientnum").eqNullSafe(F.col("_client")), "left_anti")
    return kept.unionByName(later)


def extend_history(history: DataFrame, delivery: DataFrame, number: int) -> DataFrame:
    """A history of customer rows after one more delivery of curated rows.

    Each distinct row says which delivery first held it and which one replaced
    it, if any. A delivery replaces the standing rows of its clients that it
    doesn't hold. Taking in the latest delivery again changes nothing. A
    replaced row that a later delivery holds again stands again.
    """
    fields = delivery.columns
    came = (delivery.withColumn("from_delivery", F.lit(number)).withColumn("replaced_by", F.lit(None).cast("int"))
            .withColumn("_held", F.lit(True)))
    rows = (history.withColumn("_held", F.lit(False)).unionByName(came).groupBy(*fields)
            .agg(F.min("from_delivery").alias("from_delivery"), F.max("replaced_by").alias("replaced_by"),
                 F.max("_held").alias("_held")))
    named = delivery.select(F.col("clientnum").alias("_client")).distinct()
    replaced = F.when(~F.col("_held"), F.coalesce(
        F.col("replaced_by"), F.when(F.col("_named"), F.lit(number))))
    return (rows.join(named.withColumn("_named", F.lit(True)),
                      F.col("clientnum").eqNullSafe(F.col("_client")), "left")
            .select(*fields, "from_delivery", replaced.alias("replaced_by")))


def coffee_sales(raw_coffee: DataFrame, layout: str = FIXED_LAYOUT,
                 keep: dict[str, str] | None = None) -> DataFrame:
    """Curated sales lines: decoded product code, imputed price, line total.

    Rows need an order ID and an order date (an empty ID passes). The code is
    read exactly as stored. With `layout="delimited"`, roast and size come from
    the hyphen-separated parts of codes such as 'R-M-1'. The raw coffee_type,
    roast_type, size and sales are recomputed, never trusted. `keep` adds raw
    columns as they are, under new names: {"workbook_sales": "sales"}.
    """
    product = F.col("product_id")
    if layout == FIXED_LAYOUT:
        roast, size = products.roast_type(product), products.product_size(product)
    elif layout == DELIMITED_LAYOUT:
        roast, size = products.delimited_roast_type(product), products.delimited_size(product)
    else:
        raise ValueError(f"unknown product code layout {layout!r}")
    price = products.impute_price(F.col("unit_price"), product)
    return (
        raw_coffee
        .where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
        .select(
            "order_id", "order_date", "customer_id",
            products.coffee_type(product).alias("coffee_type"),
            roast.alias("roast_type"),
            size.alias("size"),
            price.alias("unit_price"),
            products.line_sales(price, F.col("quantity")).alias("sales"),
            *[F.col(source).alias(name) for name, source in (keep or {}).items()],
        )
    )
