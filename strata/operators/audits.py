"""Data quality audits of the deliveries: what the load drops, repeats or decodes
as unknown. Counts are computed in one aggregation pass per input wherever the
checks allow, and repeated rows are found by grouping on every column with
map-side partial counts, so a row repeated millions of times costs one entry
per task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import products
from strata.functions.dates import date_rule_for, text_to_date
from strata.functions.headers import normalize_headers
from strata.functions.values import nan_to_null

RETAINED_AND_CHURNED = ("Existing Customer", "Attrited Customer")


def _checks_frame(metrics: DataFrame, names: list[str]) -> DataFrame:
    """One (check, rows) row per named metric column of a one-row frame."""
    pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return metrics.select(F.expr(f"stack({len(names)}, {pairs}) AS (`check`, rows)"))


def repeated_row_count(df: DataFrame) -> DataFrame:
    """Rows beyond the first copy of each distinct row (NULLs equal, NaNs equal)."""
    copies = df.groupBy(*df.columns).count()
    return copies.agg(F.sum(F.col("count") - 1).alias("repeated_rows"))


def dated_lines(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Every input order line with its source name and order date under the load's rule."""
    parts = []
    for name, df in sources:
        df = normalize_headers(df)
        rule = date_rule_for(df.schema["order_date"].dataType)
        parts.append(df.select(
            F.lit(name).alias("source"), "order_id", "customer_id", "product_id", "quantity",
            nan_to_null(F.col("unit_price")).alias("unit_price"),
            rule(F.col("order_date")).alias("order_date")))
    return reduce(DataFrame.unionAll, parts)


def coffee_quality_report(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows read, dropped (no date, no order ID), curated, unknown codes, imputed
    prices, NULL sizes and sales, and repeated rows, one row per check."""
    lines = dated_lines(sources)
    dated = F.col("order_date").isNotNull()
    kept = dated & F.col("order_id").isNotNull()
    product = F.col("product_id")
    price = products.impute_price(F.col("unit_price"), product)
    metrics = lines.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~dated).alias("invalid_date"),
        F.count_if(dated & F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(kept).alias("rows_curated"),
        F.count_if(kept & (products.coffee_type(product) == products.UNKNOWN)).alias("unknown_coffee_type"),
        F.count_if(kept & (products.roast_type(product) == products.UNKNOWN)).alias("unknown_roast_type"),
        F.count_if(kept & products.product_size(product).isNull()).alias("null_size"),
        F.count_if(kept & F.col("unit_price").isNull()).alias("imputed_price"),
        F.count_if(kept & products.line_sales(price, F.col("quantity")).isNull()).alias("null_sales"),
    )
    repeated = reduce(DataFrame.unionAll, [repeated_row_count(normalize_headers(df)) for _, df in sources])
    names = ["rows_read", "invalid_date", "null_order_id", "rows_curated", "unknown_coffee_type",
             "unknown_roast_type", "null_size", "imputed_price", "null_sales"]
    return _checks_frame(metrics, names).unionAll(
        _checks_frame(repeated.agg(F.sum("repeated_rows").alias("repeated_rows")), ["repeated_rows"]))


def quarantined_coffee_rows(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Input lines the curated table rejects, with the reason: no valid date, else no order ID."""
    lines = dated_lines(sources)
    reason = (F.when(F.col("order_date").isNull(), F.lit("invalid_date"))
              .when(F.col("order_id").isNull(), F.lit("null_order_id")))
    return (lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source", "reason", "order_id", "customer_id", "product_id"))


def _client_versions(bank: DataFrame) -> DataFrame:
    """Per clientnum: copies (rows) and versions (distinct rows over all columns)."""
    rows = bank.groupBy(*bank.columns).count()
    return rows.groupBy("clientnum").agg(F.sum("count").alias("copies"),
                                         F.count(F.lit(1)).alias("versions"))


def bank_repeated_clients(bank: DataFrame) -> DataFrame:
    """Client numbers delivered more than once, with copies and distinct versions."""
    return _client_versions(normalize_headers(bank)).where(F.col("copies") > 1) \
        .select("clientnum", "copies", "versions")


def bank_quality_report(bank: DataFrame) -> DataFrame:
    """Repeated, conflicting and incomplete bank records, one row per check.

    The table is read once: identical rows are grouped first, with their number
    of copies, then the distinct rows of each client, then all clients.
    """
    bank = normalize_headers(bank)
    utilization = F.col("avg_utilization_ratio")
    incomplete = {
        "nonstandard_label": ~F.coalesce(F.col("attrition_flag").isin(*RETAINED_AND_CHURNED), F.lit(False)),
        "null_utilization": utilization.isNull() | F.isnan(utilization),
        "null_inactivity": F.col("months_inactive_12_mon").isNull(),
        "null_age": F.col("customer_age").isNull(),
    }
    copies = F.col("count")
    clients = bank.groupBy(*bank.columns).count().groupBy("clientnum").agg(
        F.sum(copies).alias("rows"), F.count(F.lit(1)).alias("versions"),
        *[F.sum(F.when(condition, copies).otherwise(F.lit(0))).alias(name)
          for name, condition in incomplete.items()])
    metrics = clients.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_clients"),
        F.coalesce(F.sum(F.col("rows") - F.col("versions")), F.lit(0)).alias("repeated_rows"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_clients"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in incomplete])
    return _checks_frame(metrics, ["rows_read", "distinct_clients", "repeated_rows",
                                   "conflicting_clients", *incomplete])


def duplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once (NULLs equal, NaNs equal), with copies."""
    lines = normalize_headers(lines)
    return (lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def unparsed_order_dates(lines: DataFrame) -> DataFrame:
    """Distinct raw order date texts (exact, NULL as one) that parse to no date."""
    return (normalize_headers(lines)
            .where(text_to_date(F.col("order_date")).isNull())
            .groupBy(F.col("order_date").alias("order_date_text"))
            .agg(F.count(F.lit(1)).alias("rows")))


def order_customer_conflicts(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Orders whose lines name two or more distinct customers (exact compare)."""
    lines = reduce(DataFrame.unionAll,
                   [normalize_headers(df).select("order_id", "customer_id") for _, df in sources])
    return (lines.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.col("customers") >= 2))


def product_code_decode(product_ids: DataFrame) -> DataFrame:
    """Every distinct product code (exact) with its decoding and line count.

    Codes are counted first and decoded after, so the decoding runs once per
    distinct code rather than once per line.
    """
    counted = product_ids.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    code = F.col("product_id")
    return counted.select(
        "product_id",
        products.coffee_type(code).alias("coffee_type"),
        products.roast_type(code).alias("roast_type"),
        products.product_size(code).alias("size"),
        products.default_price(code).alias("default_price"),
        "lines",
    )
