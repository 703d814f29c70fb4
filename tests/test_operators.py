"""Operators against brute-force versions on small rows built here, including odd rows."""

import pytest
from pyspark.sql import functions as F
from marketyard.operators.integrity import KeyViolationError, check_primary_key, flag_orphans, split_orphans
from marketyard.operators.ordering import dense_index, latest_per_key
from marketyard.operators.pairing import pair_by_order, pair_cross_by_order, pair_globally
from marketyard.operators.upsert import upsert
from marketyard.plans.quality import orphan_line_item_orders


def test_latest_row_wins_even_with_nulls(spark):
    rows = [("a", 1, "f1", 0), ("a", None, "f2", 0), ("b", 2, "f1", 5), ("b", 3, "f1", 1), ("c", None, "f10", 0)]
    df = spark.createDataFrame(rows, "k string, v int, source_file string, source_row long")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"]).collect()}
    assert got == {"a": None, "b": 2, "c": None}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_index_is_a_gapless_sort_position(spark, parts):
    rows = [(f"o{i % 7}" if i % 11 else None, f"f{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "order_id string, source_file string, source_row long").repartition(parts)
    order = [F.col("order_id").asc_nulls_last(), F.col("source_file"), F.col("source_row")]
    got = sorted((r["row_index"], r["source_row"]) for r in dense_index(df, order).collect())
    expect = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert [g[0] for g in got] == list(range(200))
    assert [g[1] for g in got] == [r[2] for r in expect]


def _feeds(spark, prices, products):
    p = spark.createDataFrame(prices, "order_id string, price double, quantity int, source_file string, source_row long")
    q = spark.createDataFrame(products, "order_id string, product_id string, product_name string, source_file string, source_row long")
    return p, q


def test_pairing_within_order_and_globally(spark):
    p, q = _feeds(
        spark,
        [("A", 1.0, 1, "p", 0), ("A", 2.0, 1, "p", 1), ("B", 3.0, 1, "p", 2)],
        [("A", "x", "X", "q", 0), ("B", "y", "Y", "q", 1)],
    )
    by_order = {(r["order_id"], r["k"]): r["product_id"] for r in pair_by_order(p, q).collect()}
    assert by_order == {("A", 1): "x", ("A", 2): None, ("B", 1): "y"}
    glob = {r["row_index"]: (r["order_id"], r["product_id"], r["product_order_id"]) for r in pair_globally(p, q).collect()}
    assert glob == {0: ("A", "x", "A"), 1: ("A", "y", "B"), 2: ("B", None, None)}


def test_cross_pairing_gives_n_squared(spark):
    p, q = _feeds(spark, [("A", 1.0, 1, "p", i) for i in range(3)], [("A", f"x{i}", "X", "q", i) for i in range(3)])
    assert pair_cross_by_order(p, q).count() == 9


def test_upsert_replaces_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = latest_per_key(
        spark.createDataFrame([("a", 3, "f", 0), ("a", None, "f", 1), ("c", 4, "f", 2)], "k string, v int, source_file string, source_row long"),
        ["k"],
    ).select("k", "v")
    assert sorted(tuple(r) for r in upsert(target, batch, "k").collect()) == [("a", None), ("b", 2), ("c", 4)]


def test_primary_key_and_orphans(spark):
    with pytest.raises(KeyViolationError):
        check_primary_key(spark.createDataFrame([(None,), ("a",)], "k string"), "k")
    refs = spark.createDataFrame([("known",), ("unknown",), (None,)], "r string")
    parent = spark.createDataFrame([("known",)], "r string")
    ok, bad = split_orphans(refs, [("r", parent, "unknown_r")])
    assert sorted(r["r"] or "" for r in ok.collect()) == ["", "known"]
    assert [(r["r"], r["reason"]) for r in bad.collect()] == [("unknown", "unknown_r")]


def test_numbering_within_groups(spark):
    from marketyard.operators.ordering import number_within

    rows = [("hot" if i % 3 else f"o{i % 5}", f"f{i % 2}", i) for i in range(120)] + [(None, "f0", 500)]
    df = spark.createDataFrame(rows, "order_id string, source_file string, source_row long")
    hot = sorted(((r["source_file"], r["source_row"]), r["k"]) for r in number_within(df, ["order_id"]).collect() if r["order_id"] == "hot")
    assert [k for _, k in hot] == list(range(1, len(hot) + 1))


def test_pairing_shuffles_both_feeds_once(spark):
    p = spark.createDataFrame([("o1", 1.0, "6", "f", 0)], "order_id string, price double, quantity string, source_file string, source_row long")
    q = spark.createDataFrame([("o1", "p1", "n", "f", 0)], "order_id string, product_id string, product_name string, source_file string, source_row long")
    pairs = pair_by_order(p, q)
    assert pairs._jdf.queryExecution().toString().split("== Physical Plan ==")[1].count("Exchange hashpartitioning") == 1
    assert [(r["k"], r["product_id"]) for r in pairs.collect()] == [(1, "p1")]


def test_only_generated_header_names_are_index_columns(spark):
    from marketyard.operators.conform import drop_index_columns

    df = spark.createDataFrame([(1, 2, 3, 4)], "_c0de int, _c1 int, `Unnamed: 0` int, a int")
    assert drop_index_columns(df).columns == ["_c0de", "a"]


def test_renamed_column_fills_the_new_one(spark):
    from marketyard.operators.conform import rename_drop_columns

    both = spark.createDataFrame([(1, None, "2"), (2, 5, None), (3, None, None)], "id int, days bigint, old_days string")
    got = rename_drop_columns(both, {"old_days": "days", "absent": "days"})
    assert sorted(tuple(r) for r in got.collect()) == [(1, "2"), (2, "5"), (3, None)]


def test_too_large_prices_are_rejected(spark):
    from marketyard.plans.tables import dim_product_rows, line_item_rows, product_rejects

    rows = [("a", "n", "t", 1.005, "f", 0), ("a", "n", "t", 1e9, "f", 1), ("b", "n", "t", float("nan"), "f", 2)]
    products = spark.createDataFrame(
        rows, "product_id string, product_name string, product_type string, price double, source_file string, source_row bigint")
    assert sorted((r["product_id"], str(r["price"])) for r in dim_product_rows(products).collect()) == [("a", "1.01"), ("b", "None")]
    assert [(r["source_row"], r["reason"]) for r in product_rejects(products).collect()] == [(1, "price_overflow")]

    lines = spark.createDataFrame(
        [("o", "a", False, "f", 0), ("o", "a", True, "f", 1), ("x", "z", True, "f", 2), ("o", None, False, "f", 3)],
        "order_id string, product_id string, price_overflow boolean, source_file string, source_row bigint")
    checked = line_item_rows(lines, products.select("product_id"), spark.createDataFrame([("o",)], "order_id string"))
    assert checked.rows.count() == 2
    assert sorted((r["source_row"], r["reason"]) for r in checked.rejected.collect()) == [
        (1, "price_overflow"), (2, "unknown_order,unknown_product,price_overflow")]


@pytest.fixture
def no_broadcast(spark):
    """Joins planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_paired_lines_join_their_orders_without_another_shuffle(spark, no_broadcast):
    p, q = _feeds(spark, [("A", 1.0, 1, "p", 0), ("B", 2.0, 1, "p", 1)], [("A", "P1", "n1", "q", 0)])
    orders = spark.createDataFrame([("A",)], "order_id string")
    checked = flag_orphans(pair_by_order(p, q), [("order_id", orders, "unknown_order")])
    assert _plan(checked).count("Exchange hashpartitioning") == 2  # both feeds together, and the orders
    assert {(r["order_id"], r["product_id"], r["reason"]) for r in checked.collect()} == {("A", "P1", None), ("B", None, "unknown_order")}


def test_lines_of_unknown_orders_are_found_without_sorting_the_feeds(spark, no_broadcast):
    p, q = _feeds(
        spark,
        [("A", 1.0, 1, "p", 0), ("B", 2.0, 1, "p", 1), (None, 3.0, 1, "p", 2)],
        [("A", "P1", "n1", "q", 0), ("C", "P2", "n2", "q", 1), ("C", "P2", "n2", "q", 2)],
    )
    orders = spark.createDataFrame([("A",), ("A",), ("D",), (None,)], "order_id string")
    found = orphan_line_item_orders(p, q, orders)
    assert "Sort" not in _plan(found)
    got = sorted((r["feed"], r["source_row"], r["order_id"]) for r in found.collect())
    assert got == [("prices", 1, "B"), ("prices", 2, None), ("products", 1, "C"), ("products", 2, "C")]
