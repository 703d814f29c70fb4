"""The sales mart, the comparison of builds and the job backfill, on small made-up tables and on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketyard import jobs
from marketyard.plans import load as L
from marketyard.plans import tables as T
from marketyard.plans.mart import publish_sales_mart
from marketyard.sources.tables import Families
from marketyard.warehouse import Warehouse


def test_sales_mart_has_every_line_once_and_is_replaced(spark, small, tmp_dir):
    mart, star = jobs.build_sales_mart(spark, small), T.StarSchema(Families(spark, small))
    lines = {(r["order_id"], r["product_id"], r["price"], r["quantity"]) for r in star.line_items.collect()}
    rows = mart.collect()
    assert len(rows) == star.line_items.count() == len({r["line_item_id"] for r in rows})
    assert {(r["order_id"], r["product_id"], r["price"], r["quantity"]) for r in rows} == lines
    orders = {r["order_id"]: r for r in star.fact_orders.collect()}
    types = {r["product_id"]: r["product_type"] for r in star.dim_product.collect()}
    jobs_of = {r["user_id"]: r["job_title"] for r in T.latest_jobs(Families(spark, small)["user_job"]).collect()}
    for r in rows:
        order = orders[r["order_id"]]
        assert (r["merchant_id"], r["transaction_date"], r["product_type"]) == (order["merchant_id"], order["transaction_date"], types.get(r["product_id"]))
        assert r["month"] == (r["transaction_date"] and r["transaction_date"].date().replace(day=1))
        assert r["revenue"] == (None if None in (r["price"], r["quantity"]) else r["price"] * r["quantity"])
        if r["country"] is not None:
            assert r["job_title"] == jobs_of.get(r["user_id"])
    wh = Warehouse(spark, tmp_dir)
    publish_sales_mart(wh, mart)
    assert publish_sales_mart(wh, mart.where("line_item_id <= 5")).count() == 5
    files = [f for f in mart.inputFiles() if "month=" in f]
    assert files and len(files) == len(mart.inputFiles())


def test_jobs_are_filled_from_the_latest_row_once(spark, tmp_dir):
    wh, at = Warehouse(spark, tmp_dir), "source_file string, source_row long"
    users = spark.createDataFrame([("u1", "A", "f", 0), ("u2", "B", "f", 1), ("u3", "C", "f", 2)], f"user_id string, name string, {at}")
    cards = spark.createDataFrame([], f"user_id string, credit_card_number string, {at}")
    L.load_dim_customer(wh, {"user_data": users, "user_credit_card": cards})
    found = spark.createDataFrame(
        [("u1", "clerk", "1", "f", 0), ("u1", " CHEF ", None, "g", 0), ("u2", "N/A", "", "f", 1), ("u9", "x", "y", "f", 2)],
        f"user_id string, job_title string, job_level string, {at}",
    )
    assert [L.fill_customer_jobs(wh, found), L.fill_customer_jobs(wh, found)] == [2, 0]
    got = wh.read("dim_customer").orderBy("user_id").select("user_id", "name", "job_title", "job_level")
    assert [tuple(r) for r in got.collect()] == [("u1", "A", " CHEF ", None), ("u2", "B", "N/A", ""), ("u3", "C", None, None)]
    assert wh.read("dim_customer").where(F.col("credit_card_number").isNotNull()).count() == 0
