"""The layered jobs: raw load, curated rebuild, business views, full refresh."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators import business, curated, exact_reports, raw
from strata.plans import layers as L
from strata.plans.tables import (TableVersion, all_or_none, append_rows, counts_frame,
                                 publish_view, replace_table, reset_table, row_count,
                                 show_version, write_version)
from strata.schemas import RAW_BANK_SCHEMA, RAW_COFFEE_SCHEMA
from strata.sources.tables import SourceFolder

Step = Callable[[str], None]


@dataclass(frozen=True)
class Deliveries:
    """The inputs of one load: bank records and one or more order line sets.

    Each order line set keeps its own order date type (serial number, text or
    timestamp), so the date rule is chosen per set.
    """

    bank: DataFrame
    coffee: tuple[DataFrame, ...]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Deliveries":
        source = SourceFolder(spark, folder)
        return cls(bank=source.bank(), coffee=tuple(df for _, df in source.coffee()))


def _no_step(step: str) -> None:
    return None


def raw_coffee_rows(deliveries: Deliveries) -> DataFrame:
    """All order line sets as raw rows; each set takes its own date rule."""
    return reduce(DataFrame.unionAll, [raw.coffee_raw_rows(df) for df in deliveries.coffee])


def reset_raw_tables(spark: SparkSession, layers: L.Layers) -> None:
    reset_table(spark, layers, L.BANK_RAW, RAW_BANK_SCHEMA)
    reset_table(spark, layers, L.COFFEE_RAW, RAW_COFFEE_SCHEMA)


def raw_ingest(spark: SparkSession, layers: L.Layers, deliveries: Deliveries,
               on_step: Step = _no_step) -> DataFrame:
    """Append the bank rows, then the coffee rows, to the raw tables.

    Returns one row per raw table with the rows this run appended. An error in
    either lane propagates: the job never reports success after a failed load.
    """
    bank_rows = append_rows(spark, layers, raw.bank_raw_rows(deliveries.bank), L.BANK_RAW)
    on_step("bank_append")
    coffee_rows = append_rows(spark, layers, raw_coffee_rows(deliveries), L.COFFEE_RAW)
    on_step("coffee_append")
    return counts_frame(spark, [(L.BANK_RAW, bank_rows), (L.COFFEE_RAW, coffee_rows)])


def _write_curated(spark: SparkSession, layers: L.Layers, on_step: Step) -> list[TableVersion]:
    """New versions of both curated tables, from the raw tables, not shown yet."""
    customers = write_version(curated.bank_customers(spark.table(layers.table(L.BANK_RAW))),
                              layers, L.BANK_CUSTOMERS)
    on_step("bank_customers")
    sales = write_version(curated.coffee_sales(spark.table(layers.table(L.COFFEE_RAW))),
                          layers, L.COFFEE_SALES)
    on_step("coffee_sales")
    return [customers, sales]


def rebuild_curated(spark: SparkSession, layers: L.Layers) -> DataFrame:
    """Replace both curated tables from the raw tables, or neither; raw stays untouched."""
    versions = _write_curated(spark, layers, _no_step)
    with all_or_none(spark, layers, CURATED_TABLES):
        for version in versions:
            show_version(spark, layers, version)
    return counts_frame(spark, [(v.relation, v.rows) for v in versions])


def publish_business_views(spark: SparkSession, layers: L.Layers, on_step: Step = _no_step) -> None:
    """Define the two business views over the curated tables."""
    publish_view(spark, layers, L.DAILY_SALES_REPORT,
                 business.daily_sales_report_sql(layers.table(L.COFFEE_SALES)))
    on_step("daily_sales_report")
    publish_view(spark, layers, L.CUSTOMER_CHURN_RISK,
                 business.customer_churn_risk_sql(layers.table(L.BANK_CUSTOMERS)))
    on_step("customer_churn_risk")


def apply_bank_delivery(spark: SparkSession, layers: L.Layers, delivery: DataFrame) -> int:
    """Bring the curated bank customers up to date with a later delivery.

    Clients of the delivery take its rows in place of their own, all others
    stay. Applying a delivery again changes nothing. Returns the table's rows.
    """
    later = curated.bank_customers(raw.bank_raw_rows(delivery))
    return replace_table(spark, layers, curated.update_customers(
        spark.table(layers.table(L.BANK_CUSTOMERS)), later), L.BANK_CUSTOMERS)


def extend_bank_history(spark: SparkSession, layers: L.Layers, delivery: DataFrame, number: int) -> int:
    """Take a delivery of bank records into the stored history; returns the history's rows.

    Deliveries are numbered in the order they came. Without a stored history
    this one is the first.
    """
    rows, table = curated.bank_customers(raw.bank_raw_rows(delivery)), layers.table(L.BANK_HISTORY)
    if spark.catalog.tableExists(table):
        history = spark.table(table)
    else:
        history = spark.createDataFrame([], T.StructType(
            rows.schema.fields + [T.StructField(name, T.IntegerType()) for name in ("from_delivery", "replaced_by")]))
    return replace_table(spark, layers, curated.extend_history(history, rows, number), L.BANK_HISTORY)


def apply_sales_changes(spark: SparkSession, layers: L.Layers, added: DataFrame,
                        withdrawn: DataFrame | None = None) -> DataFrame:
    """Bring the stored daily sales sums up to date and return the report.

    ``added`` and ``withdrawn`` are raw order lines; a corrected line is in both.
    Only these and the stored sums are read. Without stored sums the lines
    added are the first. Changes may come in any order: sums of lines withdrawn before
    they are added wait for them.
    """
    keys, table = business.DAILY_REPORT_KEYS, layers.table(L.DAILY_SALES_SUMS)
    parts = [exact_reports.signed_sums(curated.coffee_sales(added), keys)]
    if withdrawn is not None:
        parts.append(exact_reports.signed_sums(curated.coffee_sales(withdrawn), keys, -1))
    if spark.catalog.tableExists(table):
        parts.append(spark.table(table))
    replace_table(spark, layers, exact_reports.add_sums(parts, keys), L.DAILY_SALES_SUMS)
    return exact_reports.daily_report(spark.table(table))


CURATED_TABLES = (L.BANK_CUSTOMERS, L.COFFEE_SALES)
BUSINESS_VIEWS = (L.DAILY_SALES_REPORT, L.CUSTOMER_CHURN_RISK)
REFRESH_RELATIONS = (L.BANK_RAW, L.COFFEE_RAW, L.BANK_CUSTOMERS, L.COFFEE_SALES,
                     L.DAILY_SALES_REPORT, L.CUSTOMER_CHURN_RISK)


def full_refresh(spark: SparkSession, layers: L.Layers, deliveries: Deliveries,
                 on_step: Step = _no_step) -> DataFrame:
    """Rebuild every layer from the deliveries.

    Creates the layers if absent, resets both raw tables to empty typed tables,
    loads raw and writes new versions of the curated tables. Only then are both
    tables switched to them and the views published; if anything fails or stops
    before the end, tables and views stay as the last finished run left them. A
    process killed within the switch itself, which only changes catalog
    entries, can leave some of them switched; the next run sets all of them.
    Running again gives the same tables; raw rows are never doubled. `on_step`
    is called with the name of each finished step (for progress reporting).
    """
    L.create_layers(spark, layers)
    on_step("layers")
    reset_raw_tables(spark, layers)
    on_step("reset")
    raw_ingest(spark, layers, deliveries, on_step)
    versions = _write_curated(spark, layers, on_step)
    with all_or_none(spark, layers, CURATED_TABLES, BUSINESS_VIEWS):
        for version in versions:
            show_version(spark, layers, version)
        publish_business_views(spark, layers, on_step)
    return relation_counts(spark, layers, REFRESH_RELATIONS)


def relation_counts(spark: SparkSession, layers: L.Layers, relations) -> DataFrame:
    return counts_frame(spark, [(r, row_count(spark, layers, r)) for r in relations])
