"""Layer lifecycle: repeatable refresh, append semantics, stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import business
from strata.operators.conform import SchemaMismatch
from strata.plans import jobs, runs
from strata.plans import layers as L
from strata.plans.tables import append_rows, publish_view, reset_table
from strata.schemas import RAW_COFFEE_SCHEMA
from strata.sources.tables import SourceFolder
from tests.compare import normalized

STEPS = ["layers", "reset", "bank_append", "coffee_append", "bank_customers", "coffee_sales",
         "daily_sales_report", "customer_churn_risk"]


def _counts(df):
    return {r.relation: r.rows for r in df.collect()}


@pytest.fixture(scope="module")
def expected(spark, small_folder):
    return _counts(runs.run_full_refresh(spark, small_folder))


def test_refresh_twice_gives_same_tables(spark, small_folder, expected):
    layers = L.Layers.fresh(spark)
    deliveries = jobs.Deliveries.from_folder(spark, small_folder)
    jobs.full_refresh(spark, layers, deliveries)
    assert _counts(jobs.full_refresh(spark, layers, deliveries)) == expected


PUBLISHED = jobs.CURATED_TABLES + jobs.BUSINESS_VIEWS


def _published(spark, layers):
    return {name: normalized(spark.table(layers.table(name)).collect())
            for name in PUBLISHED if spark.catalog.tableExists(layers.table(name))}


@pytest.mark.parametrize("stop_after", STEPS)
def test_stop_shows_nothing_new_and_restart_finishes(spark, small_folder, stop_after):
    """Curated tables and views stay as they were while a refresh with other input is stopped."""
    layers = L.Layers.fresh(spark)
    good = jobs.Deliveries.from_folder(spark, small_folder)
    first = jobs.Deliveries(bank=good.bank.limit(20), coffee=tuple(df.limit(30) for df in good.coffee))
    second = jobs.Deliveries(bank=good.bank.limit(10), coffee=tuple(df.limit(15) for df in good.coffee))

    def stop(step):
        if step == stop_after:
            raise runs.RefreshStopped(step)

    with pytest.raises(runs.RefreshStopped):
        jobs.full_refresh(spark, layers, first, on_step=stop)
    assert _published(spark, layers) == {}
    jobs.full_refresh(spark, layers, first)
    before = _published(spark, layers)
    with pytest.raises(runs.RefreshStopped):
        jobs.full_refresh(spark, layers, second, on_step=stop)
    assert _published(spark, layers) == before
    counts = _counts(jobs.full_refresh(spark, layers, second))
    assert counts[L.BANK_RAW] == counts[L.BANK_CUSTOMERS] == 10


def test_replaced_columns_leave_no_old_ones(spark, small_folder):
    layers = runs._coffee_lane(spark, small_folder)
    publish_view(spark, layers, L.DAILY_SALES_REPORT,
                 business.daily_sales_report_sql(layers.table(L.COFFEE_SALES)))
    report = spark.table(layers.table(L.DAILY_SALES_REPORT))
    before = normalized(report.collect())
    sales = runs.replace_sales_columns(spark, layers)
    assert sales.columns == ["order_id", "order_date", "customer_id", "country", "coffee_type",
                             "quantity", "unit_price", "sales"]
    assert sales.where("country IS NOT NULL AND quantity IS NOT NULL").count() > 0
    assert normalized(spark.table(layers.table(L.DAILY_SALES_REPORT)).collect()) == before


def test_delivery_applied_again_changes_nothing(spark, small_folder):
    layers = runs._bank_lane(spark, small_folder)
    publish_view(spark, layers, L.CUSTOMER_CHURN_RISK,
                 business.customer_churn_risk_sql(layers.table(L.BANK_CUSTOMERS)))
    later = SourceFolder(spark, small_folder).bank_update()
    customers = []
    for _ in range(2):
        jobs.apply_bank_delivery(spark, layers, later)
        customers.append(normalized(spark.table(layers.table(L.BANK_CUSTOMERS)).collect()))
        assert spark.table(layers.table(L.CUSTOMER_CHURN_RISK)).count() == len(customers[-1])
    assert customers[0] == customers[1]


def test_failed_load_leaves_curated_as_before(spark, small_folder, expected):
    layers = L.Layers.fresh(spark)
    good = jobs.Deliveries.from_folder(spark, small_folder)
    jobs.full_refresh(spark, layers, good)
    broken = jobs.Deliveries(bank=good.bank.withColumn("surprise", F.lit(1)), coffee=good.coffee)
    with pytest.raises(SchemaMismatch):
        jobs.full_refresh(spark, layers, broken)
    assert spark.table(layers.table(L.COFFEE_SALES)).count() == expected[L.COFFEE_SALES]
    assert spark.table(layers.table(L.DAILY_SALES_REPORT)).count() == expected[L.DAILY_SALES_REPORT]


def test_views_follow_rebuilt_curated(spark, small_folder, expected):
    counts = _counts(runs.run_rebuild_curated(spark, small_folder))
    assert counts == {L.BANK_CUSTOMERS: expected[L.BANK_CUSTOMERS], L.COFFEE_SALES: expected[L.COFFEE_SALES]}


def test_repeat_ingest_doubles(spark, small_folder, expected):
    counts = _counts(runs.run_repeat_ingest(spark, small_folder))
    assert counts == {L.BANK_RAW: 2 * expected[L.BANK_RAW], L.COFFEE_RAW: 2 * expected[L.COFFEE_RAW]}


def test_feed_append_needs_drop_request(spark, small_folder):
    from strata.operators.raw import feed_raw_rows
    layers = L.Layers.fresh(spark)
    L.create_layers(spark, layers)
    reset_table(spark, layers, L.COFFEE_RAW, RAW_COFFEE_SCHEMA)
    feed = SourceFolder(spark, small_folder).feed()
    with pytest.raises(SchemaMismatch):
        append_rows(spark, layers, feed_raw_rows(feed), L.COFFEE_RAW)
    assert spark.table(layers.table(L.COFFEE_RAW)).count() == 0
    assert append_rows(spark, layers, feed_raw_rows(feed, drop_extra=True), L.COFFEE_RAW) == feed.count()
