"""Reports against brute-force computations in pandas on the smallest tables."""

import math

import pandas as pd
from pyspark.sql import functions as F

from marketyard.plans import reports as R
from marketyard.plans import tables as T
from marketyard.sources.tables import Families


def test_exact_percentiles_match_nearest_rank(spark):
    rows = [(m, float(v), f"o{m}{i}") for m in range(3) for i, v in enumerate(range(1 + m * 37, 120 + m * 51, 3))]
    df = spark.createDataFrame(rows, "month int, value double, order_id string").repartition(5)
    got = {r["month"]: (r["orders"], r["p50"], r["p90"], r["p99"]) for r in R.exact_percentiles(df, "month", "value", "order_id", (50, 90, 99)).collect()}
    pdf = pd.DataFrame(rows, columns=["month", "value", "order_id"])
    for m, g in pdf.groupby("month"):
        v = sorted(g["value"])
        n = len(v)
        assert got[m] == (n, v[math.ceil(0.5 * n) - 1], v[math.ceil(0.9 * n) - 1], v[math.ceil(0.99 * n) - 1])


def test_households_match_union_find(spark, small):
    fam = Families(spark, small)
    got = {r["user_id"]: (r["household_id"], r["household_size"]) for r in
           R.link_customers_by_shared_card(fam["user_data"], fam["user_credit_card"]).collect()}
    cards = fam["user_credit_card"].toPandas()
    users = set(fam["user_data"].toPandas()["user_id"]) | set(cards["user_id"])
    parent = {u: u for u in users}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    cards["digits"] = cards["credit_card_number"].fillna("").str.replace(r"[^0-9]", "", regex=True)
    for _, g in cards[cards["digits"] != ""].groupby("digits"):
        ids = list(g["user_id"])
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in users:
        groups.setdefault(find(u), []).append(u)
    expect = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == expect


def test_basket_histogram_sums_to_all_orders(spark, small):
    star = T.StarSchema(Families(spark, small))
    hist = R.basket_size_histogram(star).collect()
    assert sum(r["orders"] for r in hist) == star.fact_orders.count()
    assert abs(sum(r["share"] for r in hist) - 1.0) < 1e-9


def test_sample_is_seeded_and_partition_independent(spark, small):
    star = T.StarSchema(Families(spark, small))
    a = {r["order_id"] for r in R.sample_orders_for_audit(star, 0.05, seed=7).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["order_id"] for r in R.sample_orders_for_audit(T.StarSchema(Families(spark, small)), 0.05, seed=7).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and 0 < len(a)


def test_top_products_ranks(spark, small):
    star = T.StarSchema(Families(spark, small))
    top = R.top_products_by_type(star).collect()
    by_type = {}
    for r in top:
        by_type.setdefault(r["product_type"], []).append((r["rank"], -r["units"], r["product_id"]))
    for ranks in by_type.values():
        ranks.sort()
        assert [x[0] for x in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
        assert [x[1:] for x in ranks] == sorted(x[1:] for x in ranks)


def test_products_bought_together(spark):
    from types import SimpleNamespace

    from marketyard.plans.reports import products_bought_together

    lines = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", None), ("3", "b"), ("3", "a"), ("4", "c")]
    star = SimpleNamespace(line_items=spark.createDataFrame(lines, "order_id string, product_id string"))
    assert [tuple(r) for r in products_bought_together(star).collect()] == [("a", "b", 2, 3, 2, 2 * 4 / 6)]


def test_customer_estimates_are_close_and_small_groups_take_small_sketches(spark):
    class Star:
        fact_orders = spark.range(6000).selectExpr(
            "if(id < 40, 'small', 'large') AS merchant_id", "if(id = 0, '', concat('U', id % 5000)) AS user_id",
            "timestamp_ntz'2024-05-07 10:00:00' AS transaction_date",
        )

    found = R.approx_customers_per_merchant_month(Star)
    # This aggregate has a buffer of full size for every group.
    assert "approx_count_distinct" not in found._jdf.queryExecution().optimizedPlan().toString()
    counts = {r["merchant_id"]: r["customers_estimate"] for r in found.collect()}
    assert counts["small"] == 40
    assert abs(counts["large"] - 5000) < 150
