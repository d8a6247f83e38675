"""Physical plan shapes that matter at scale: shuffles, pushdown, Python workers."""

from __future__ import annotations


from strata.operators import audits, business, curated, raw, sales_reports
from strata.plans import jobs
from strata.sources.tables import SourceFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curated_sales_is_narrow_and_pushed_down(spark, small_folder):
    sales = curated.coffee_sales(jobs.raw_coffee_rows(jobs.Deliveries.from_folder(spark, small_folder)))
    plan = _plan(sales)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(order_id)" in plan


def test_curated_customers_and_risk_are_narrow(spark, small_folder):
    customers = curated.bank_customers(raw.bank_raw_rows(SourceFolder(spark, small_folder).bank()))
    assert "Exchange" not in _plan(customers)
    assert "Exchange" not in _plan(business.customer_churn_risk(customers))


def test_daily_report_has_one_shuffle_with_partial_aggregation(spark, small_folder):
    sales = curated.coffee_sales(jobs.raw_coffee_rows(jobs.Deliveries.from_folder(spark, small_folder)))
    report = business.daily_sales_report(sales)
    report.collect()
    plan = _plan(report)
    assert plan.count("Exchange hashpartitioning") == 1 or plan.count("ShuffleQueryStage") == 1
    assert "partial_sum" in plan


def test_report_scan_reads_only_needed_columns(spark, small_folder):
    sales = curated.coffee_sales(jobs.raw_coffee_rows(jobs.Deliveries.from_folder(spark, small_folder)))
    plan = _plan(business.daily_sales_report(sales))
    assert "customer_name" not in plan and "email" not in plan


def test_top_customers_uses_per_task_top_k(spark, small_folder):
    sales = curated.coffee_sales(jobs.raw_coffee_rows(jobs.Deliveries.from_folder(spark, small_folder)))
    plan = _plan(sales_reports.top_customers_by_sales(sales))
    assert "TakeOrderedAndProject" in plan


def test_bank_audit_reads_its_table_once(spark, small_folder):
    plan = _plan(audits.bank_quality_report(SourceFolder(spark, small_folder).bank()))
    assert plan.count("FileScan") == plan.count("Scan") == 1
