"""Comparisons of two deliveries of curated bank customers.

A client may have several rows in a delivery, and repeated rows change nothing.
Clients are compared only if both deliveries hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.churn import RISK_ORDER, risk_level


def curated_drift(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per column, how the clients' values differ between the deliveries.

    A client counts as changed in a column if its distinct values differ, as
    filled or emptied if it had or has only NULL, and as increased or decreased
    if all its numbers rose above or fell below the earlier ones. Text columns
    have no order, so these two are NULL there. The values of one client are
    grouped by value before they are grouped by client, so a client with very
    many rows is spread over the tasks.
    """
    fields = [f for f in first.schema.fields if f.name != "clientnum"]
    clients = [df.select("clientnum") for df in (first, second)]
    both = (first.join(clients[1], "clientnum", "left_semi").withColumn("later", F.lit(False))
            .unionByName(second.join(clients[0], "clientnum", "left_semi")
                         .withColumn("later", F.lit(True))))

    def entry(field: T.StructField):
        number = F.lit(None) if isinstance(field.dataType, T.StringType) else F.col(field.name)
        return F.struct(F.lit(field.name).alias("column_name"),
                        F.col(field.name).cast("string").alias("value"),
                        number.cast("double").alias("number"))

    values = (both.select("clientnum", "later", F.inline(F.array(*[entry(f) for f in fields])))
              .groupBy("clientnum", "column_name", "value")
              .agg(F.bool_or(~F.col("later")).alias("before"), F.bool_or("later").alias("after"),
                   F.max("number").alias("number")))
    before, after, known = F.col("before"), F.col("after"), F.col("value").isNotNull()
    per_client = (values.groupBy("clientnum", "column_name")
                  .agg(F.bool_or(before != after).alias("changed"),
                       F.bool_or(before & known).alias("had"), F.bool_or(after & known).alias("has"),
                       F.min(F.when(before, F.col("number"))).alias("least_before"),
                       F.max(F.when(before, F.col("number"))).alias("most_before"),
                       F.min(F.when(after, F.col("number"))).alias("least_after"),
                       F.max(F.when(after, F.col("number"))).alias("most_after")))
    counts = (per_client.groupBy("column_name")
              .agg(F.count(F.lit(1)).alias("clients"), F.count_if("changed").alias("changed"),
                   F.count_if(~F.col("had") & F.col("has")).alias("filled"),
                   F.count_if(F.col("had") & ~F.col("has")).alias("emptied"),
                   F.count_if(F.col("least_after") > F.col("most_before")).alias("increased"),
                   F.count_if(F.col("most_after") < F.col("least_before")).alias("decreased")))
    names = first.sparkSession.createDataFrame(
        [(f.name, not isinstance(f.dataType, T.StringType)) for f in fields],
        "column_name string, ordered boolean")
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("clients", "changed", "filled", "emptied")]
    moved = [F.when(F.col("ordered"), F.coalesce(c, F.lit(0))).alias(c) for c in ("increased", "decreased")]
    return names.join(counts, "column_name", "left").select("column_name", *counted, *moved)


def _standing(customers: DataFrame, when: str) -> DataFrame:
    """Each client's highest risk tier, as its place in the order, and whether it left."""
    tier = F.array_position(F.array(*[F.lit(level) for level in RISK_ORDER]), risk_level())
    return (customers.groupBy("clientnum")
            .agg(F.max(tier).cast("int").alias(f"{when}_tier"),
                 F.max("is_churned").alias(f"{when}_churned")))


def churn_risk_followup(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per earlier risk tier, what became of the clients who had not left by then.

    Counts those who left by the later delivery and those whose tier rose or fell.
    """
    stayed = _standing(first, "before").where(F.col("before_churned") == 0)
    later = F.col("after_tier")
    return (stayed.join(_standing(second, "after"), "clientnum")
            .groupBy("before_tier")
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.count_if(F.col("after_churned") == 1).alias("churned"),
                 F.count_if(later > F.col("before_tier")).alias("raised"),
                 F.count_if(later < F.col("before_tier")).alias("lowered"))
            .select(F.element_at(F.array(*[F.lit(level) for level in RISK_ORDER]),
                                 F.col("before_tier")).alias("churn_risk_level"),
                    "clients", "churned", (F.col("churned") / F.col("clients")).alias("churn_rate"),
                    "raised", "lowered"))
