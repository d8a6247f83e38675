"""Identities, baskets, visits, price history and date orders against plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.operators import baskets, customer_reports, date_audits, earlier_prices, identities
from strata.plans import jobs, runs
from strata.plans.layers import BANK_HISTORY, Layers, create_layers
from strata.sources.tables import SourceFolder
from tests.compare import normalized


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def people(customers: list[tuple]) -> dict[str, str]:
    """Each customer's person, by comparing every two of them."""
    person = {c: c for c, _, _ in customers}
    for (a, name_a, mail_a), (b, name_b, mail_b) in itertools.combinations(customers, 2):
        if None in (name_a, name_b, mail_a, mail_b) or mail_a != mail_b:
            continue
        if edits(name_a.lower(), name_b.lower()) <= 2:
            old, new = sorted((person[a], person[b]), reverse=True)
            person = {c: new if p == old else p for c, p in person.items()}
    return person


def test_identities_equal_a_comparison_of_all_pairs(spark):
    """Made-up customers with short, accented and nearly equal names on few emails."""
    draw = random.Random(4)
    customers = [(f"C{i:03}", "".join(draw.choices("aéB", k=draw.randint(1, 9))), f"{draw.randint(1, 12)}@x")
                 for i in range(150)]
    customers += [("D1", None, "1@x"), ("D2", "aab", None), ("D3", None, None), ("D4", "x" * 3000, "1@x"),
                  ("D5", "x" * 2999 + "Yz", "1@x"), ("D6", "ÉCOLE", "9@y"), ("D7", "école", "9@y")]
    table = spark.createDataFrame(customers, "customer_id string, customer_name string, email string")
    found = identities.merge_identities(spark, table).collect()
    assert len(found) == len(customers)
    assert {r.customer_id: r.person_id for r in found} == people(customers)
    assert identities.merge_identities(spark, table.limit(0)).count() == 0


def test_baskets_equal_plain_counting(spark):
    """Made-up orders; codes are spelt in several ways and repeated."""
    draw = random.Random(9)
    codes = ["L-M-1", "lm1", " R-S-2", "RS2", "E D1", "A", "-", None, "X-9"]
    lines = [(f"O{i}", draw.choice(codes)) for i in range(60) for _ in range(draw.randint(1, 7))]
    orders = defaultdict(set)
    for order, code in lines:
        plain = "".join((code or "").split()).replace("-", "").upper()
        if plain:
            orders[order].add(plain)
    counts = Counter(s for o in orders.values() for n in range(1, 6) for s in itertools.combinations(sorted(o), n))
    expected = []
    for found, number in counts.items():
        if len(found) > 1 and number >= 5:
            support, chance = number / len(orders), 1.0
            for product in found:
                chance *= counts[product,] / len(orders)
            expected.append((" ".join(found), len(found), number, support, support / chance))
    table = spark.createDataFrame(lines, "order_id string, product_id string")
    assert expected and normalized(map(tuple, baskets.bought_together(spark, table).collect())) == normalized(expected)
    assert baskets.bought_together(spark, table.limit(0)).count() == 0


def test_missing_prices_take_the_last_earlier_price(spark):
    """Made-up lines: same day, later day, zero price, two prices on one day, no product."""
    lines = [("a", 1, "LM1", 3.0), ("b", 1, "LM1", 4.0), ("c", 1, "LM1", None), ("d", 2, "LM1", None),
             ("e", 3, "LM1", 0.0), ("f", 4, "LM1", None), ("g", 4, None, None), ("h", 4, "lm1", None)]
    sales = spark.createDataFrame(
        [(o, dt.date(2021, 1, day), "C", p, 2, price, 6.0 if price is None else price)
         for o, day, p, price in lines],
        "order_id string, order_date date, customer_id string, product_id string, quantity long,"
        "delivered_price double, unit_price double")
    found = {r.order_id: (r.unit_price, r.price_source)
             for r in earlier_prices.impute_prices_as_of(sales).collect()}
    assert found == {"a": (3.0, "delivered"), "b": (4.0, "delivered"), "c": (6.0, "default"), "d": (4.0, "earlier"),
                     "e": (0.0, "delivered"), "f": (4.0, "earlier"), "g": (6.0, "default"), "h": (6.0, "default")}


def test_date_orders(spark):
    texts = ["25/12/2021", " 1/2/2021", "99/99/2021", "12-25-2021", "13-1-2021", "5.5.2021", "1/13.2021",
             "2021-01-02", None, "", "2/29/2021", "29.2.2020x", "7.31.2020\n"]
    found = date_audits.date_orders(spark.createDataFrame([(t,) for t in texts], "order_date string"))
    assert {tuple(r) for r in found.collect()} == {
        ("/", 4, 1, 0, "day first"), ("-", 2, 1, 1, "mixed"), (".", 2, 0, 1, "month first")}


def test_survival_counts_clients_once_and_censors(spark):
    rows = [(1, "Blue", 10, 1), (1, "Blue", 8, 0), (2, "Blue", 10, 0), (3, "Blue", 5, 0), (4, "Blue", 12, 1),
            (5, "Blue", None, 1), (6, None, 3, 1)]
    found = customer_reports.churn_survival_curve(spark.createDataFrame(
        rows + rows, "clientnum long, card_category string, months_on_book long, is_churned int"))
    assert {tuple(r) for r in found.collect()} == {
        ("Blue", 5, 4, 0, 1.0), ("Blue", 10, 3, 1, 1 - 1 / 3), ("Blue", 12, 1, 1, 0.0), (None, 3, 1, 1, 0.0)}


def test_history_stays_when_a_delivery_comes_again(spark, small_folder):
    layers, source = Layers.fresh(spark), SourceFolder(spark, small_folder)
    create_layers(spark, layers)
    for number, delivery in ((1, source.bank()), (2, source.bank_update()), (2, source.bank_update())):
        jobs.extend_bank_history(spark, layers, delivery, number)
    history = spark.table(layers.table(BANK_HISTORY))
    assert normalized(map(tuple, history.collect())) == normalized(
        map(tuple, runs.run_bank_customer_history(spark, small_folder).collect()))
    standing = history.where(F.col("replaced_by").isNull()).drop("from_delivery", "replaced_by")
    assert normalized(map(tuple, standing.collect())) == normalized(
        map(tuple, runs.run_apply_bank_delivery(spark, small_folder).distinct().collect()))
