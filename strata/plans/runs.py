"""Jobs over a folder of delivered source tables, one function per job.

Each takes a session and the folder holding the deliveries (see
`strata.sources.tables`) and returns the job's result as a DataFrame. Jobs
that write the layers do so in a fresh set of layers under the session's
shared working folder, so runs never see each other's tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strata.functions.headers import header_report
from strata.operators import (approx, audits, baskets, business, coffee_customers, curated, customer_reports,
                              date_audits, deliveries, earlier_prices, exact_reports, modeling, raw,
                              reconciliation, sales_reports)
from strata.plans import jobs
from strata.plans import layers as L
from strata.plans.tables import append_rows, publish_view, replace_table, reset_table
from strata.schemas import RAW_BANK_SCHEMA, RAW_COFFEE_SCHEMA
from strata.sources.tables import (BANK_TABLE, COFFEE_SERIAL_TABLE, COFFEE_TEXT_TABLE, FEED_TABLE,
                                   SourceFolder)


class RefreshStopped(RuntimeError):
    """Raised by a progress hook to stop a refresh after a chosen step."""


def _deliveries(spark: SparkSession, folder: str) -> jobs.Deliveries:
    return jobs.Deliveries.from_folder(spark, folder)


def curated_sales_rows(spark: SparkSession, folder: str, layout: str = curated.FIXED_LAYOUT,
                       keep: dict[str, str] | None = None) -> DataFrame:
    """Curated sales lines computed straight from the deliveries, nothing stored."""
    return curated.coffee_sales(jobs.raw_coffee_rows(_deliveries(spark, folder)), layout, keep)


def curated_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Curated bank customers computed straight from the deliveries, nothing stored."""
    return curated.bank_customers(raw.bank_raw_rows(_deliveries(spark, folder).bank))


def _both_bank_deliveries(spark: SparkSession, folder: str) -> list[DataFrame]:
    source = SourceFolder(spark, folder)
    return [curated.bank_customers(raw.bank_raw_rows(df)) for df in (source.bank(), source.bank_update())]


# Raw layer -----------------------------------------------------------------

def run_ingest_bank_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bank records into an empty raw bank table and return its rows."""
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    reset_table(spark, layers, L.BANK_RAW, RAW_BANK_SCHEMA)
    append_rows(spark, layers, raw.bank_raw_rows(_deliveries(spark, folder).bank), L.BANK_RAW)
    return spark.table(layers.table(L.BANK_RAW))


def run_ingest_coffee_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Load both order line sets into an empty raw coffee table and return its rows."""
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    reset_table(spark, layers, L.COFFEE_RAW, RAW_COFFEE_SCHEMA)
    append_rows(spark, layers, jobs.raw_coffee_rows(_deliveries(spark, folder)), L.COFFEE_RAW)
    return spark.table(layers.table(L.COFFEE_RAW))


def run_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw loads as one job; the rows appended to each raw table."""
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    jobs.reset_raw_tables(spark, layers)
    return jobs.raw_ingest(spark, layers, _deliveries(spark, folder))


def run_repeat_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Reset once, load twice: append semantics put every input row in twice."""
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    jobs.reset_raw_tables(spark, layers)
    deliveries = _deliveries(spark, folder)
    jobs.raw_ingest(spark, layers, deliveries)
    jobs.raw_ingest(spark, layers, deliveries)
    return jobs.relation_counts(spark, layers, (L.BANK_RAW, L.COFFEE_RAW))


# Curated and business layers ------------------------------------------------

def _bank_lane(spark: SparkSession, folder: str) -> L.Layers:
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    reset_table(spark, layers, L.BANK_RAW, RAW_BANK_SCHEMA)
    append_rows(spark, layers, raw.bank_raw_rows(_deliveries(spark, folder).bank), L.BANK_RAW)
    replace_table(spark, layers, curated.bank_customers(spark.table(layers.table(L.BANK_RAW))),
                  L.BANK_CUSTOMERS)
    return layers


def _coffee_lane(spark: SparkSession, folder: str) -> L.Layers:
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    reset_table(spark, layers, L.COFFEE_RAW, RAW_COFFEE_SCHEMA)
    append_rows(spark, layers, jobs.raw_coffee_rows(_deliveries(spark, folder)), L.COFFEE_RAW)
    replace_table(spark, layers, curated.coffee_sales(spark.table(layers.table(L.COFFEE_RAW))),
                  L.COFFEE_SALES)
    return layers


def run_bank_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw bank rows, replace the curated customer table, return it."""
    return spark.table(_bank_lane(spark, folder).table(L.BANK_CUSTOMERS))


def run_coffee_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw coffee rows, replace the curated sales table, return it."""
    return spark.table(_coffee_lane(spark, folder).table(L.COFFEE_SALES))


def run_daily_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The coffee lane end to end, read through the published business view."""
    layers = _coffee_lane(spark, folder)
    publish_view(spark, layers, L.DAILY_SALES_REPORT,
                 business.daily_sales_report_sql(layers.table(L.COFFEE_SALES)))
    return spark.table(layers.table(L.DAILY_SALES_REPORT))


def run_customer_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The bank lane end to end, read through the published business view."""
    layers = _bank_lane(spark, folder)
    publish_view(spark, layers, L.CUSTOMER_CHURN_RISK,
                 business.customer_churn_risk_sql(layers.table(L.BANK_CUSTOMERS)))
    return spark.table(layers.table(L.CUSTOMER_CHURN_RISK))


def run_coffee_sales_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Curated sales read with the hyphen-delimited product code layout."""
    return curated_sales_rows(spark, folder, curated.DELIMITED_LAYOUT)


def run_apply_bank_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Curated customers, with the churn risk view over them, after the later delivery."""
    layers = _bank_lane(spark, folder)
    publish_view(spark, layers, L.CUSTOMER_CHURN_RISK,
                 business.customer_churn_risk_sql(layers.table(L.BANK_CUSTOMERS)))
    jobs.apply_bank_delivery(spark, layers, SourceFolder(spark, folder).bank_update())
    return spark.table(layers.table(L.BANK_CUSTOMERS))


def run_bank_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the bank customers after both deliveries."""
    layers, source = L.Layers.fresh(spark), SourceFolder(spark, folder)
    L.create_layers(spark, layers)
    for number, delivery in enumerate((source.bank(), source.bank_update()), start=1):
        jobs.extend_bank_history(spark, layers, delivery, number)
    return spark.table(layers.table(L.BANK_HISTORY))


def replace_sales_columns(spark: SparkSession, layers: L.Layers) -> DataFrame:
    """Replace curated sales by a version with country and quantity, without roast and size."""
    sales = curated.coffee_sales(spark.table(layers.table(L.COFFEE_RAW)),
                                 keep={"country": "country", "quantity": "quantity"})
    replace_table(spark, layers, sales.select("order_id", "order_date", "customer_id", "country",
                                              "coffee_type", "quantity", "unit_price", "sales"),
                  L.COFFEE_SALES)
    return spark.table(layers.table(L.COFFEE_SALES))


def run_replace_curated_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Curated sales after a change of columns under the published daily report."""
    layers = _coffee_lane(spark, folder)
    publish_view(spark, layers, L.DAILY_SALES_REPORT,
                 business.daily_sales_report_sql(layers.table(L.COFFEE_SALES)))
    return replace_sales_columns(spark, layers)


def run_coffee_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated customer table from the order lines and return it."""
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    rows = coffee_customers.coffee_customers(jobs.raw_coffee_rows(_deliveries(spark, folder)))
    replace_table(spark, layers, rows, L.COFFEE_CUSTOMERS)
    return spark.table(layers.table(L.COFFEE_CUSTOMERS))


# Whole-pipeline jobs -----------------------------------------------------------

def run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all layers from the deliveries; row count per relation."""
    return jobs.full_refresh(spark, L.Layers.fresh(spark), _deliveries(spark, folder))


def run_refresh_restart(spark: SparkSession, folder: str, stop_after: str = "bank_append") -> DataFrame:
    """A refresh that stops after `stop_after`, then runs again from the start."""
    layers = L.Layers.fresh(spark)
    deliveries = _deliveries(spark, folder)

    def stop(step: str) -> None:
        if step == stop_after:
            raise RefreshStopped(step)

    try:
        jobs.full_refresh(spark, layers, deliveries, on_step=stop)
    except RefreshStopped:
        pass
    return jobs.full_refresh(spark, layers, deliveries)


def run_rebuild_curated(spark: SparkSession, folder: str) -> DataFrame:
    """With raw loaded once and views published, rebuild curated (twice: same tables)."""
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    jobs.reset_raw_tables(spark, layers)
    jobs.raw_ingest(spark, layers, _deliveries(spark, folder))
    jobs.rebuild_curated(spark, layers)
    jobs.publish_business_views(spark, layers)
    return jobs.rebuild_curated(spark, layers)


# Reports over curated rows ------------------------------------------------------

def run_churn_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.churn_risk_summary(curated_customer_rows(spark, folder))


def run_churn_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.churn_rate_by_segment(curated_customer_rows(spark, folder))


def run_risk_tier_vs_churn(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.risk_tier_vs_churn(curated_customer_rows(spark, folder))


def run_churn_flag_values(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.churn_flag_values(_deliveries(spark, folder).bank)


def run_sales_by_product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.sales_by_product_attributes(curated_sales_rows(spark, folder))


def run_monthly_sales_by_coffee_type(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.monthly_sales_by_coffee_type(curated_sales_rows(spark, folder))


def run_customer_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.customer_sales_totals(curated_sales_rows(spark, folder))


def run_top_customers_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.top_customers_by_sales(curated_sales_rows(spark, folder))


def run_coffee_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.sales_by_country(
        curated_sales_rows(spark, folder, keep={"country": "country"}))


def run_workbook_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.workbook_sales_reconciliation(
        curated_sales_rows(spark, folder, keep={"workbook_sales": "sales"}))


def run_customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return coffee_customers.retention_by_cohort(curated_sales_rows(spark, folder))


def run_bank_curated_drift(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.curated_drift(*_both_bank_deliveries(spark, folder))


def run_churn_risk_followup(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.churn_risk_followup(*_both_bank_deliveries(spark, folder))


def run_price_imputation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.price_imputation_summary(jobs.raw_coffee_rows(_deliveries(spark, folder)))


# Audits -------------------------------------------------------------------------

def _coffee_sources(spark: SparkSession, folder: str):
    return SourceFolder(spark, folder).coffee()


def run_coffee_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.coffee_quality_report(_coffee_sources(spark, folder))


def run_quarantine_coffee_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected coffee lines to the quarantine table and return it."""
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    replace_table(spark, layers, audits.quarantined_coffee_rows(_coffee_sources(spark, folder)),
                  L.COFFEE_QUARANTINE)
    return spark.table(layers.table(L.COFFEE_QUARANTINE))


def run_bank_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.bank_quality_report(SourceFolder(spark, folder).bank())


def run_bank_repeated_clients(spark: SparkSession, folder: str) -> DataFrame:
    return audits.bank_repeated_clients(SourceFolder(spark, folder).bank())


def run_duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_order_lines(SourceFolder(spark, folder).coffee_serial())


def run_unparsed_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unparsed_order_dates(SourceFolder(spark, folder).coffee_text())


def run_order_customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.order_customer_conflicts(_coffee_sources(spark, folder))


def run_product_code_decode(spark: SparkSession, folder: str) -> DataFrame:
    source = SourceFolder(spark, folder)
    ids = [source.coffee_serial(), source.coffee_text(), source.feed()]
    return audits.product_code_decode(reduce(DataFrame.unionAll, [df.select("product_id") for df in ids]))


def run_serial_to_date(spark: SparkSession, folder: str) -> DataFrame:
    return date_audits.serial_dates(SourceFolder(spark, folder).coffee_serial())


def run_text_to_date(spark: SparkSession, folder: str) -> DataFrame:
    return date_audits.text_dates(SourceFolder(spark, folder).coffee_text())


def run_order_date_forms(spark: SparkSession, folder: str) -> DataFrame:
    source = SourceFolder(spark, folder)
    return date_audits.order_date_forms(source.coffee() + [(FEED_TABLE, source.feed())])


def run_normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The header report of the four delivered tables."""
    source = SourceFolder(spark, folder)
    names = [BANK_TABLE, COFFEE_SERIAL_TABLE, COFFEE_TEXT_TABLE, FEED_TABLE]
    return header_report(spark, [(name, source.table(name).columns) for name in names])


def run_append_feed_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Append the point-of-sale events to an empty raw coffee table, extras dropped."""
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    reset_table(spark, layers, L.COFFEE_RAW, RAW_COFFEE_SCHEMA)
    append_rows(spark, layers, raw.feed_raw_rows(SourceFolder(spark, folder).feed(), drop_extra=True),
                L.COFFEE_RAW)
    return spark.table(layers.table(L.COFFEE_RAW))


# Approximate statistics and models ----------------------------------------------

def run_approx_distinct_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_day(curated_sales_rows(spark, folder))


def run_approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_sales_quantiles(curated_sales_rows(spark, folder))


def run_approx_utilization_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_utilization_quantiles(curated_customer_rows(spark, folder))


def run_churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.churn_prediction(curated_customer_rows(spark, folder))


def run_churn_lift_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.churn_lift_by_decile(curated_customer_rows(spark, folder))


def run_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.customer_segments(curated_customer_rows(spark, folder))


def run_reproducible_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return exact_reports.sales_totals(curated_sales_rows(spark, folder))


def run_delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    source = SourceFolder(spark, folder)
    return reconciliation.differing_records(
        *(raw.bank_raw_rows(delivery) for delivery in (source.bank(), source.bank_update())))


def run_infer_date_format(spark: SparkSession, folder: str) -> DataFrame:
    return date_audits.date_orders(SourceFolder(spark, folder).coffee_text())


def run_impute_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return earlier_prices.impute_prices_as_of(
        curated_sales_rows(spark, folder, keep=earlier_prices.KEPT_COLUMNS))


def run_churn_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.churn_survival_curve(curated_customer_rows(spark, folder))


def run_coffee_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(
        spark, curated_sales_rows(spark, folder, keep={"product_id": "product_id"}))
