"""Approximate statistics and models checked against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators import approx, modeling
from strata.operators.ranking import equal_groups, global_rank
from strata.plans import runs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.01"


def test_distinct_customers_within_error(spark, folder):
    sales = runs.curated_sales_rows(spark, folder)
    estimate = approx.approx_distinct_customers_by_day(sales).toPandas()
    exact = (sales.groupBy("order_date")
             .agg(F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
             .toPandas())
    both = estimate.merge(exact, on="order_date")
    assert len(both) == len(exact) == len(estimate)
    assert (both["lines"] == both["n"]).all()
    err = (both["approx_customers"] - both["exact"]).abs()
    ok = np.where(both["exact"] < 20, err <= 1, err <= 0.05 * both["exact"])
    assert ok.all()


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    ordered = np.sort(values)
    n = len(ordered)
    target = math.ceil(q * n)
    positions = np.nonzero(ordered == got)[0] + 1
    return positions.size > 0 and np.min(np.abs(positions - target)) <= 0.01 * n


def test_sales_quantiles_rank_error(spark, folder):
    sales = runs.curated_sales_rows(spark, folder)
    got = approx.approx_sales_quantiles(sales).toPandas()
    raw = sales.where(F.col("sales").isNotNull()).select("coffee_type", "sales").toPandas()
    for row in got.itertuples():
        values = raw.loc[raw.coffee_type == row.coffee_type, "sales"].to_numpy()
        assert row.lines == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q)


def test_utilization_quantiles_skip_nan_and_null(spark):
    rows = [(1, "a", 0.1), (2, "a", float("nan")), (3, "a", None), (4, "a", 0.3),
            (5, None, 0.5), (6, "a", 0.2)]
    df = spark.createDataFrame(rows, "clientnum long, income_category string, avg_utilization_ratio double")
    got = {r["income_category"]: r for r in approx.approx_utilization_quantiles(df).collect()}
    assert got["a"]["customers"] == 3 and got["a"]["median"] == 0.2 and got["a"]["p90"] == 0.3
    assert got[None]["customers"] == 1 and got[None]["median"] == 0.5


def test_global_rank_and_equal_groups_match_brute_force(spark):
    values = [(i, float((i * 37) % 11)) for i in range(103)]
    df = spark.createDataFrame(values, "id long, v double").repartition(7)
    ranked = global_rank(df, F.col("v").desc(), F.col("id"), total_name="n")
    ranked = ranked.withColumn("g", equal_groups(F.col("rank"), F.col("n"), 10)).toPandas()
    expected = pd.DataFrame(values, columns=["id", "v"]).sort_values(["v", "id"], ascending=[False, True])
    expected["rank"] = range(1, len(expected) + 1)
    merged = ranked.merge(expected, on="id", suffixes=("", "_x"))
    assert (merged["rank"] == merged["rank_x"]).all()
    sizes = ranked.groupby("g").size().sort_index().tolist()
    assert sizes == [11, 11, 11, 10, 10, 10, 10, 10, 10, 10]


def test_global_rank_is_gapless_over_many_sorted_partitions(spark):
    rows = spark.range(1_000_000).select(
        "id", (F.xxhash64("id") % 1000).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ranked = global_rank(rows, F.col("v").desc(), F.col("id"))
        checks = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tuple(checks) == (1_000_000, 1, 1_000_000)


def test_segments_need_as_many_distinct_rows(spark):
    rows = spark.createDataFrame([(i, *[1.0] * 5) for i in range(20)],
                                 "clientnum long, " + ", ".join(
                                     f"{c} double" for c in modeling.SEGMENT_FEATURES))
    with pytest.raises(ValueError, match="distinct rows"):
        modeling.customer_segments(rows, k=3)


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_churn_prediction_out_of_fold_and_ranks(spark, folder):
    customers = runs.curated_customer_rows(spark, folder)
    scored = modeling.churn_prediction(customers).toPandas()
    labels = modeling.client_labels(customers, ()).select("clientnum", "label").toPandas()
    merged = scored.merge(labels, on="clientnum")
    assert scored["clientnum"].is_unique
    assert len(merged) == labels["clientnum"].nunique()
    assert scored["churn_probability"].between(0, 1).all()
    assert _auc(merged["label"].to_numpy(), merged["churn_probability"].to_numpy()) >= 0.75


def test_churn_lift_laws(spark, folder):
    customers = runs.curated_customer_rows(spark, folder)
    deciles = modeling.churn_lift_by_decile(customers).toPandas().sort_values("decile")
    overall = deciles["churned"].sum() / deciles["clients"].sum()
    assert deciles["decile"].tolist() == list(range(1, 11))
    assert deciles["clients"].max() - deciles["clients"].min() <= 1
    assert deciles["clients"].is_monotonic_decreasing
    assert deciles.iloc[0]["churn_rate"] >= 2 * overall
    assert deciles.iloc[-1]["churn_rate"] <= overall


def test_segments_nearest_own_centre(spark, folder):
    customers = runs.curated_customer_rows(spark, folder)
    segments = modeling.customer_segments(customers, k=5).toPandas()
    feats = list(modeling.SEGMENT_FEATURES)
    rows = customers.select("clientnum", *feats).toPandas()
    rows = rows.dropna(subset=feats)
    assert len(rows) == len(segments)
    z = (rows[feats] - rows[feats].mean()) / rows[feats].std(ddof=0)
    # Rows of one client are identical in the features only by chance, so the
    # check works on the row level through the shared order of both frames.
    z = z.to_numpy()
    seg = segments.sort_values("clientnum", kind="stable")
    order = np.argsort(rows["clientnum"].to_numpy(), kind="stable")
    z = z[order]
    labels = seg["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centres = np.stack([z[labels == j].mean(axis=0) for j in range(5)])
    dist = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(z)), labels]
    assert (own <= dist.min(axis=1) * (1 + 1e-9) + 1e-12).all()
