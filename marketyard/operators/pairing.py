"""Pairing the two line-item feeds.

The price feed and the product feed describe the same order lines in two exports. Within one
order, the k-th price row and the k-th product row in source order are the same line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketyard.functions import int_from_digits, nan_to_null
from marketyard.operators.ordering import SOURCE_ORDER, dense_index, number_within

PRODUCT_COLUMNS = ("product_id", "product_name")


def clean_price_feed(prices: DataFrame) -> DataFrame:
    """Price rows with ``price`` NaN as null and ``quantity`` as the integer of its ASCII digits."""
    return prices.withColumn("price", nan_to_null("price")).withColumn("quantity", int_from_digits("quantity"))


def pair_by_order(prices: DataFrame, products: DataFrame) -> DataFrame:
    """One row per price row with the product row at the same position k within its order.

    An unmatched price row keeps null product columns; a product row with no price row k is dropped, and
    rows without an order pair with nothing. Output: the price columns, ``k`` and ``product_id``, ``product_name``.

    Both feeds are shuffled once, together and by order; numbering and pairing then sort within orders. The result stays dealt by
    ``order_id``, so a join on it that follows needs no further shuffle, and columns that nobody reads are not shuffled.
    """
    lines = prices.withColumn("__feed", F.lit(0))
    sold = products.select("order_id", *SOURCE_ORDER, F.lit(1).alias("__feed"), *[F.col(c).alias(f"__{c}") for c in PRODUCT_COLUMNS])
    both = lines.unionByName(sold, allowMissingColumns=True).repartition("order_id")
    numbered = number_within(both, ["order_id", "__feed"])
    at_k = Window.partitionBy("order_id").orderBy("k", "__feed")
    same = (F.lead("k").over(at_k) == F.col("k")) & F.col("order_id").isNotNull()
    found = {c: F.when(same, F.lead(f"__{c}").over(at_k)) for c in PRODUCT_COLUMNS}
    return numbered.withColumns(found).where("__feed = 0").select(*[F.col(f"`{c}`") for c in prices.columns], "k", *PRODUCT_COLUMNS)


def pair_cross_by_order(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Every price row of an order with every product row of that order, as the join on the order alone.

    Rows are numbered ``i`` (prices) and ``j`` (products) from 1 in source order within the order.
    Orders missing from either feed give no rows.
    """
    p = number_within(prices, ["order_id"], SOURCE_ORDER, "i")
    q = number_within(
        products.select("order_id", "product_id", "product_name", *SOURCE_ORDER), ["order_id"], SOURCE_ORDER, "j"
    ).select("order_id", "j", "product_id", "product_name")
    return p.join(q, "order_id", "inner")


def pair_globally(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Pair by global position: both feeds sorted by order (then source order), row i with row i.

    Output: ``row_index``, the price columns, and ``product_id``, ``product_name`` and
    ``product_order_id`` of product row i, null past the end of the product feed.
    """
    order = [F.col("order_id").asc_nulls_last(), F.col("source_file"), F.col("source_row")]
    p = dense_index(prices, order, "row_index")
    q = dense_index(products.select("order_id", "product_id", "product_name", *SOURCE_ORDER), order, "row_index")
    q = q.select("row_index", "product_id", "product_name", F.col("order_id").alias("product_order_id"))
    return p.join(q, "row_index", "left")
