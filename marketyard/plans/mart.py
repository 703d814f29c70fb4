"""The sales mart: one wide row per sold line, stored by month, so that reports need no joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.warehouse import Warehouse

MART = "sales_mart"
COLUMNS = {
    "line_item_id": "bigint", "order_id": "string", "month": "date", "transaction_date": "timestamp_ntz", "user_id": "string", "country": "string",
    "user_type": "string", "job_title": "string", "merchant_id": "string", "merchant_name": "string", "staff_id": "string", "staff_level": "string",
    "delay_in_days": "int", "product_id": "string", "product_name": "string", "product_type": "string", "price": "decimal(10,2)", "quantity": "int",
    "revenue": "decimal(38,2)",
}


def sales_rows(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, merchants: DataFrame, staff: DataFrame) -> DataFrame:
    """Every order line with the facts of its order, product, customer, merchant and staff member.

    The arguments are warehouse tables with one row per key, so no line is lost or doubled. An id that is null or unknown gives null facts.
    """
    wide = (
        lines.join(orders.drop("estimated_arrival"), "order_id", "left")
        .join(products.select("product_id", "product_name", "product_type"), "product_id", "left")
        .join(customers.select("user_id", "country", "user_type", "job_title"), "user_id", "left")
        .join(merchants.select("merchant_id", F.col("name").alias("merchant_name")), "merchant_id", "left")
        .join(staff.select("staff_id", F.col("job_level").alias("staff_level")), "staff_id", "left")
        .withColumns({"month": F.trunc("transaction_date", "month"), "revenue": F.col("price") * F.col("quantity")})
    )
    return wide.select(*[F.col(c).cast(t).alias(c) for c, t in COLUMNS.items()])


def publish_sales_mart(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Store the mart in ``wh``, split by month, in place of an earlier one; returns it, read back.

    Rows are dealt by month and line, so a large month is written by several tasks, and a small one into few files. Readers see the
    old mart until the new one is complete.
    """
    dealt = rows.repartitionByRange("month", "line_item_id")
    wh.commit(wh.write_pending(MART, dealt, "base", uuid.uuid4().hex[:12], partition_by=["month"]))
    return wh.read(MART).select(*[F.col(c).cast(t).alias(c) for c, t in COLUMNS.items()])
