"""Column rules on small rows built here, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import churn, dates, headers, products
from strata.operators import business, curated

D = dt.date


def test_product_rules(spark):
    rows = [
        ("RM1", None, 2, "Regular", "Medium", 1.0, 5.0, 10.0),
        ("R-M-1", None, 2, "Regular", "Unknown", None, 5.0, 10.0),
        ("ES0.5", None, 3, "Espresso", "Light", 0.5, 3.0, 9.0),
        ("LD2.5", 7.25, 2, "Latte", "Dark", 2.5, 7.25, 14.5),
        ("LM1", None, 1, "Latte", "Medium", 1.0, 6.0, 6.0),
        ("AL1", None, 1, "Americano", "Unknown", 1.0, 4.5, 4.5),
        ("MM-1", None, 2, "Mocha", "Medium", -1.0, 6.5, 13.0),
        ("rm1", None, 1, "Unknown", "Unknown", 1.0, 5.0, 5.0),
        ("XD1", 0.0, 4, "Unknown", "Dark", 1.0, 0.0, 0.0),
        ("RM1D", None, 1, "Regular", "Medium", None, 5.0, 5.0),
        ("LM1oz", None, 1, "Latte", "Medium", None, 6.0, 6.0),
        ("E", None, -1, "Espresso", "Unknown", None, 3.0, -3.0),
        ("", None, 1, "Unknown", "Unknown", None, 5.0, 5.0),
        (None, None, 2, "Unknown", "Unknown", None, 5.0, 10.0),
        ("RM1", None, None, "Regular", "Medium", 1.0, 5.0, None),
        ("RM 1.5e1 ", -2.0, 1, "Regular", "Medium", 15.0, -2.0, -2.0),
    ]
    df = spark.createDataFrame(
        [(f"o{i}", D(2020, 1, 1), r[0], r[1], r[2]) for i, r in enumerate(rows)],
        "order_id string, order_date date, product_id string, unit_price double, quantity long")
    df = df.withColumn("customer_id", F.lit("c"))
    got = {r.order_id: r for r in curated.coffee_sales(df).collect()}
    for i, row in enumerate(rows):
        g = got[f"o{i}"]
        assert (g.coffee_type, g.roast_type, g.size, g.unit_price, g.sales) == row[3:], row


def test_delimited_layout(spark):
    df = spark.createDataFrame([("R-M-1",), ("RM1",), ("L-S-0.5",), ("L-X-2",)], "product_id string")
    got = df.select(products.delimited_roast_type(F.col("product_id")).alias("r"),
                    products.delimited_size(F.col("product_id")).alias("s")).collect()
    assert [(r.r, r.s) for r in got] == [("Medium", 1.0), ("Unknown", None), ("Light", 0.5),
                                         ("Unknown", 2.0)]


def test_churn_flag(spark):
    # Labels with odd spelling, including a no-break space, are made up for the test.
    labels = ["Existing Customer", "Attrited Customer", "existing customer", None,
              "Existing Customer ", "Existing Customer", "Closed"]
    df = spark.createDataFrame([(x,) for x in labels], "a string")
    got = [r[0] for r in df.select(churn.churn_flag(F.col("a"))).collect()]
    assert got == [0, 1, 1, 1, 1, 1, 1]


def test_risk_tiers(spark):
    rows = [(0.05, 3, "High Risk"), (0.05, 2, "Medium Risk"), (0.05, None, "Medium Risk"),
            (0.1, 6, "Medium Risk"), (0.199, 0, "Medium Risk"), (0.2, 6, "Low Risk"),
            (None, 6, "Low Risk"), (float("nan"), 6, "Low Risk"), (0.0, 3, "High Risk")]
    df = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(rows)],
                               "clientnum long, avg_utilization_ratio double, months_inactive_12_mon long")
    df = df.withColumn("customer_age", F.lit(1)).withColumn("income_category", F.lit("x")) \
        .withColumn("total_trans_ct", F.lit(1))
    got = {r.clientnum: r.churn_risk_level for r in business.customer_churn_risk(df).collect()}
    assert [got[i] for i in range(len(rows))] == [r[2] for r in rows]


def test_serial_dates(spark):
    rows = [(43713.0, D(2019, 9, 5)), (43713.75, D(2019, 9, 5)), (0.0, D(1899, 12, 30)),
            (60.0, D(1900, 2, 28)), (-0.5, D(1899, 12, 29)), (20190905.0, None),
            (float("nan"), None), (None, None), (-81182.0, D(1677, 9, 22)), (132321.0, None),
            (132320.9, D(2262, 4, 11)), (-81182.5, None)]
    df = spark.createDataFrame(rows, "s double, expected date")
    got = df.select(dates.serial_to_date(F.col("s")).alias("d"), "expected").collect()
    assert all(r.d == r.expected for r in got), got


def test_text_dates(spark):
    rows = [("2019-09-05", D(2019, 9, 5)), ("2019-09-05 13:45:00", D(2019, 9, 5)),
            ("9/5/2019", D(2019, 9, 5)), ("12/31/2019", D(2019, 12, 31)), ("09/05/2019", D(2019, 9, 5)),
            ("  2019-09-05\t", D(2019, 9, 5)), ("2021-02-30", None), ("43713", None),
            ("05.09.2019", None), ("2019-09-05T10:00:00Z", None), ("pending", None), ("", None),
            (None, None), ("2019-9-5", None), ("2019-09-05 25:00:00", None)]
    df = spark.createDataFrame(rows, "t string, expected date")
    got = df.select("t", dates.text_to_date(F.col("t")).alias("d"), "expected").collect()
    assert all(r.d == r.expected for r in got), [(r.t, r.d) for r in got if r.d != r.expected]


def test_date_rule_follows_column_type(spark):
    df = spark.createDataFrame([("43713",)], "order_date string")
    assert dates.normalize_date(df, "order_date").first()[0] is None
    df = spark.createDataFrame([(43713.0,)], "order_date double")
    assert dates.normalize_date(df, "order_date").first()[0] == D(2019, 9, 5)
    ts = spark.createDataFrame([(dt.datetime(2019, 9, 5, 23, 30, tzinfo=dt.timezone.utc),)],
                               "order_date timestamp")
    assert dates.normalize_date(ts, "order_date").first()[0] == D(2019, 9, 5)


@pytest.mark.parametrize("header,name", [
    ("Product ID", "product_id"), ("CLIENTNUM", "clientnum"),
    ("Total_Amt_Chng_Q4_Q1", "total_amt_chng_q4_q1"), ("Unit  Price ($)", "unit_price"),
    ("orderDate", "orderdate"), ("Año", "a_o"), ("__x__", "x")])
def test_snake_names(spark, header, name):
    assert headers.snake_name(header) == name
    df = spark.createDataFrame([(header,)], "h string")
    assert df.select(headers.snake_name_column(F.col("h"))).first()[0] == name


def test_header_errors(spark):
    with pytest.raises(headers.HeaderError):
        headers.normalized_names(["???"])
    with pytest.raises(headers.HeaderError):
        headers.normalized_names(["a b", "a-b"])


def test_daily_report_counts_lines_not_orders(spark):
    df = spark.createDataFrame(
        [("o1", D(2020, 1, 1), "Latte", 5.0, 10.0), ("o1", D(2020, 1, 1), "Latte", 7.0, 70.0),
         ("o1", D(2020, 1, 1), "Latte", 3.0, None), ("o2", D(2020, 1, 2), "Mocha", 1.0, None)],
        "order_id string, order_date date, coffee_type string, unit_price double, sales double")
    got = {r.order_date: r for r in business.daily_sales_report(df).collect()}
    assert (got[D(2020, 1, 1)].total_sales, got[D(2020, 1, 1)].transaction_count,
            got[D(2020, 1, 1)].avg_price) == (80.0, 3, 5.0)
    assert got[D(2020, 1, 2)].total_sales is None
