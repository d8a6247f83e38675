"""Exact sums, signed changes of a stored report, and reconciliation of deliveries."""

from __future__ import annotations

import math
import random
import struct
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from strata.operators import exact_reports, reconciliation
from strata.operators.raw import coffee_raw_rows
from strata.plans import jobs, runs
from strata.plans.layers import Layers, create_layers
from strata.sources.tables import SourceFolder
from tests.compare import normalized


def bits(value: float | None) -> bytes | None:
    return None if value is None else struct.pack(">d", value)


def test_sums_are_exact_for_any_partitioning(spark):
    """Made-up values of all sizes, on which ordinary sums depend on their order."""
    draw = random.Random(6)
    values = [draw.choice([-1, 1]) * draw.random() * 2.0 ** draw.randint(-1074, 1000) for _ in range(3000)]
    values += [2.0 ** k for k in range(-1074, 1020, 7)] + [5e-324, -0.0, 1.7e308, -1.7e308, 0.1, 0.2]
    rows = [("all", v, v) for v in values] + [("tie", v, 1.0) for v in (1.0, 2.0 ** -53)]
    rows += [("zero", 0.1, -0.0), ("zero", -0.1, -0.0), ("none", None, None), ("nan", math.nan, 1.0),
             ("inf", math.inf, 1.0), ("inf", 3.0, 1.0), ("both", math.inf, 1.0), ("both", -math.inf, 1.0),
             ("over", 1.7e308, 1.7e308), ("over", 1.7e308, 1.7e308)]
    table = spark.createDataFrame(rows, "coffee_type string, sales double, unit_price double")
    found = [{r.coffee_type: (r.lines, bits(r.total_sales), bits(r.avg_price)) for r in
              exact_reports.sales_totals(table.repartition(n).sort(F.rand(n))).collect()} for n in (1, 7)]
    assert found[0] == found[1]
    total = sum(map(Fraction, values))
    assert found[0]["all"] == (len(values), bits(float(total)), bits(float(total / len(values))))
    assert found[0]["tie"][1] == bits(1.0) and found[0]["zero"] == (2, bits(0.0), bits(0.0))
    assert found[0]["none"] == (1, None, None) and found[0]["inf"][1] == bits(math.inf)
    assert all(math.isnan(struct.unpack(">d", found[0][k][1])[0]) for k in ("nan", "both"))
    assert found[0]["over"][1:] == (bits(math.inf), bits(1.7e308))


def test_withdrawn_lines_leave_no_trace(spark, small_folder):
    """The stored report equals one built anew, whichever change comes first."""
    first, new = (coffee_raw_rows(df) for _, df in SourceFolder(spark, small_folder).coffee())
    gone = first.filter("quantity > 3 or order_id is null").unionByName(
        new.limit(1).select(*(F.lit(None).alias(c) if c == "quantity" else F.col(c) for c in new.columns)))
    gone = spark.createDataFrame(gone.collect(), new.schema)
    layers = Layers.fresh(spark)
    create_layers(spark, layers)
    jobs.apply_sales_changes(spark, layers, first.limit(0), gone)
    jobs.apply_sales_changes(spark, layers, first)
    jobs.apply_sales_changes(spark, layers, new.unionByName(gone))
    changed = jobs.apply_sales_changes(spark, layers, first.limit(0))
    report = runs.run_daily_sales_report(spark, small_folder)
    assert changed.columns == report.columns
    assert normalized(map(tuple, changed.collect())) == normalized(map(tuple, report.collect()))


def test_reconciliation_finds_differing_records_only(spark):
    schema = "clientnum long, gender string, credit_limit double"
    earlier = [(1, "F", 0.0), (2, None, None), (2, None, None), (3, "M", 1.0), (4, None, 5.0), (5, "", None)]
    later = [(5, None, None), (4, None, 5.0), (2, None, None), (1, "F", -0.0), (3, "m", 1.0)]
    found = reconciliation.differing_records(
        spark.createDataFrame(earlier, schema), spark.createDataFrame(later, schema))
    assert {tuple(r) for r in found.collect()} == {
        (2, None, None, 2, 1), (3, "M", 1.0, 1, 0), (3, "m", 1.0, 0, 1), (5, "", None, 1, 0), (5, None, None, 0, 1)}


@pytest.mark.parametrize("parts", [1, 5])
def test_a_delivery_equals_itself_in_any_order(spark, small_folder, parts):
    bank = SourceFolder(spark, small_folder).bank()
    assert reconciliation.differing_records(bank, bank.repartition(parts).sort(F.rand(1))).count() == 0
