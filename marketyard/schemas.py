"""Declared schemas of the warehouse tables and the raw families that feed them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, TS = StringType(), TimestampNTZType()
MONEY = DecimalType(10, 2)

DIM_PRODUCT = _schema(("product_id", S), ("product_name", S), ("product_type", S), ("price", MONEY))
DIM_CUSTOMER = _schema(
    ("user_id", S), ("name", S), ("creation_date", TS), ("street", S), ("state", S), ("city", S),
    ("country", S), ("birthdate", DateType()), ("gender", S), ("device_address", S), ("user_type", S),
    ("job_title", S), ("job_level", S), ("credit_card_number", S), ("issuing_bank", S),
)
DIM_MERCHANT = _schema(
    ("merchant_id", S), ("name", S), ("creation_date", TS), ("street", S), ("state", S), ("city", S),
    ("country", S), ("contact_number", S),
)
DIM_STAFF = _schema(
    ("staff_id", S), ("name", S), ("job_level", S), ("street", S), ("state", S), ("city", S),
    ("country", S), ("contact_number", S), ("creation_date", TS),
)
DIM_CAMPAIGN = _schema(
    ("campaign_id", S), ("campaign_name", S), ("campaign_description", S), ("discount", DecimalType(5, 2)),
)
FACT_ORDERS = _schema(
    ("order_id", S), ("user_id", S), ("merchant_id", S), ("staff_id", S), ("transaction_date", TS),
    ("estimated_arrival", TS), ("delay_in_days", IntegerType()),
)
FACT_LINE_ITEMS = _schema(
    ("line_item_id", LongType()), ("order_id", S), ("product_id", S), ("price", MONEY), ("quantity", IntegerType()),
)
FACT_CAMPAIGN_TRANSACTIONS = _schema(
    ("transaction_id", LongType()), ("order_id", S), ("campaign_id", S), ("transaction_date", TS),
    ("estimated_arrival", TS), ("availed", BooleanType()),
)

# Warehouse table -> (schema, key column).
WAREHOUSE = {
    "dim_product": (DIM_PRODUCT, "product_id"),
    "dim_customer": (DIM_CUSTOMER, "user_id"),
    "dim_merchant": (DIM_MERCHANT, "merchant_id"),
    "dim_staff": (DIM_STAFF, "staff_id"),
    "dim_campaign": (DIM_CAMPAIGN, "campaign_id"),
    "fact_orders": (FACT_ORDERS, "order_id"),
    "fact_campaign_transactions": (FACT_CAMPAIGN_TRANSACTIONS, "transaction_id"),
    "fact_line_items": (FACT_LINE_ITEMS, "line_item_id"),
}
DIMENSIONS = ("dim_product", "dim_customer", "dim_merchant", "dim_staff", "dim_campaign")
FACTS = ("fact_orders", "fact_campaign_transactions", "fact_line_items")

# Raw export families, each with its key (first) column.
FAMILIES = {
    "product_list": "product_id",
    "user_data": "user_id",
    "user_credit_card": "user_id",
    "merchant_data": "merchant_id",
    "staff_data": "staff_id",
    "campaign_data": "campaign_id",
    "transactional_campaign_data": "order_id",
    "order_data": "order_id",
    "order_with_merchant_data": "order_id",
    "order_delay": "order_id",
    "line_item_data_prices": "order_id",
    "line_item_data_products": "order_id",
}

# Declared payload types of the raw families, used to reconcile files whose formats disagree.
_STR = StringType()
RAW_SCHEMAS = {
    "product_list": _schema(("product_id", _STR), ("product_name", _STR), ("product_type", _STR), ("price", DoubleType())),
    "user_data": _schema(*[(c, _STR) for c in ("user_id", "name", "creation_date", "street", "state", "city", "country",
                                              "birthdate", "gender", "device_address", "user_type")]),
    "user_credit_card": _schema(*[(c, _STR) for c in ("user_id", "name", "credit_card_number", "issuing_bank")]),
    "merchant_data": _schema(*[(c, _STR) for c in ("merchant_id", "name", "creation_date", "street", "state", "city",
                                                  "country", "contact_number")]),
    "staff_data": _schema(*[(c, _STR) for c in ("staff_id", "name", "job_level", "street", "state", "city", "country",
                                               "contact_number", "creation_date")]),
    "campaign_data": _schema(*[(c, _STR) for c in ("campaign_id", "campaign_name", "campaign_description", "discount")]),
    "order_data": _schema(*[(c, _STR) for c in ("order_id", "user_id", "transaction_date", "estimated_arrival")]),
    "order_with_merchant_data": _schema(*[(c, _STR) for c in ("order_id", "merchant_id", "staff_id")]),
    "order_delay": _schema(("order_id", _STR), ("delay_in_days", LongType())),
    "line_item_data_prices": _schema(("order_id", _STR), ("price", DoubleType()), ("quantity", _STR)),
    "line_item_data_products": _schema(*[(c, _STR) for c in ("order_id", "product_name", "product_id")]),
    "transactional_campaign_data": _schema(*[(c, _STR) for c in ("order_id", "campaign_id", "transaction_date",
                                                                "estimated_arrival", "availed")]),
}
