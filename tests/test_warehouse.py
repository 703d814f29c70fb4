"""Warehouse commits: upserts, continued keys, failed loads, and resumed builds."""

import pytest
from pyspark.sql import functions as F

from marketyard.operators.integrity import KeyViolationError
from marketyard.plans import load as L
from marketyard.sources.tables import Families
from marketyard.warehouse import Warehouse


def test_failed_check_leaves_table_unchanged(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    good = spark.createDataFrame([("a", "n", "t", None)], "product_id string, product_name string, product_type string, price decimal(10,2)")
    L.upsert_table(wh, "dim_product", good, "one")
    bad = spark.createDataFrame([(None, "n", "t", None)], good.schema)
    with pytest.raises(KeyViolationError):
        L.upsert_table(wh, "dim_product", bad, "two")
    assert [r["product_id"] for r in wh.read("dim_product").collect()] == ["a"]


def test_append_keys_continue(spark, small, tmp_dir):
    fam = Families(spark, small)
    wh = Warehouse(spark, tmp_dir)
    L.load_dim_campaign(wh, fam)
    L.load_fact_orders(wh, fam)
    L.load_fact_campaign_transactions(wh, fam)
    n = wh.read("fact_campaign_transactions").count()
    L.load_fact_campaign_transactions(wh, fam)
    keys = sorted(r[0] for r in wh.read("fact_campaign_transactions").select("transaction_id").collect())
    assert keys == list(range(1, 2 * n + 1))
