"""Load jobs: fill the five dimensions and three facts of a :class:`~marketyard.warehouse.Warehouse`.

Keyed tables (dimensions and ``fact_orders``) are upserted: the batch's latest row per key replaces
the stored row, and keys absent from the batch stay. Keys are checked unique and non-null on the
written segment before it is committed, so a violation leaves the table unchanged. The append
facts (``fact_campaign_transactions``, ``fact_line_items``) number their rows after the current
maximum key and quarantine rows whose references dangle. Every load reports its input row count.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marketyard.operators.integrity import check_primary_key
from marketyard.operators.upsert import upsert
from marketyard.plans import tables as T
from marketyard.schemas import DIMENSIONS, FACTS, WAREHOUSE
from marketyard.session import written
from marketyard.warehouse import Warehouse

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("input_rows", LongType()),
        StructField("stored_rows", LongType()),
        StructField("rejected_rows", LongType()),
    ]
)


@dataclass
class LoadResult:
    table: str
    input_rows: int
    input_columns: int
    stored_rows: int
    rejected_rows: int
    skipped: bool = False


def _new_load_id() -> str:
    return uuid.uuid4().hex[:12]


def _quarantine(wh: Warehouse, table: str, rejected: DataFrame, load_id: str) -> int:
    """Append rejected rows, tagged with the load, to ``quarantine_<table>``; return their count.

    Loads do this before they commit their table, so a load that stops in between is run again and none of its
    rejected rows is lost. The second time they are only counted.
    """
    if load_id in wh.completed_loads(f"quarantine_{table}"):
        return wh.read(f"quarantine_{table}").where(F.col("load_id") == load_id).count()
    path = wh.write_pending(f"quarantine_{table}", rejected.withColumn("load_id", F.lit(load_id)), "delta", load_id)
    rows = wh.last_rows
    wh.commit(path)
    return rows


def upsert_table(wh: Warehouse, table: str, batch: DataFrame, load_id: str) -> None:
    """Merge ``batch`` (one row per key) into ``table``; commit only if keys stay unique and non-null.

    An absent table is created by this first write, with the declared column types.
    """
    schema, key = WAREHOUSE[table]
    typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    merged = upsert(wh.read(table), typed, key) if wh.exists(table) else typed
    path = wh.write_pending(table, merged, "base", load_id)
    check_primary_key(wh.spark.read.parquet(path), key, table)
    wh.commit(path)


def append_table(wh: Warehouse, table: str, rows_from_first_key, load_id: str, overwrite: bool = False) -> None:
    """Append rows numbered after the current maximum key (or replace the table when ``overwrite``)."""
    schema, key = WAREHOUSE[table]
    first = 1
    if not overwrite and wh.exists(table):
        top = wh.read(table).agg(F.max(key)).first()[0]
        first = (top or 0) + 1
    rows = rows_from_first_key(first).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    kind = "base" if overwrite or not wh.exists(table) else "delta"
    path = wh.write_pending(table, rows, kind, load_id)
    check_primary_key(wh.spark.read.parquet(path), key, table)
    wh.commit(path)


class _Counted:
    """A load's main input family and its row count.

    The count is a separate aggregate: an observation on the input would be counted once per use of
    the input in the executed plans (sampling for range partitioning, orphan splits), which inflates it.
    """

    def __init__(self, df: DataFrame, name: str):
        self.df = df
        self.name = name
        self.columns = len(df.columns)

    @property
    def rows(self) -> int:
        return self.df.count()


def _finish(wh: Warehouse, table: str, source: "_Counted", rejected: int) -> LoadResult:
    return LoadResult(table, source.rows, source.columns, wh.read(table).count(), rejected)


def load_dim_product(wh: Warehouse, families, load_id: str | None = None) -> LoadResult:
    """Upsert products: latest catalogue row per product_id; rows with a price beyond decimal(10,2) are kept aside."""
    load_id = load_id or _new_load_id()
    src = _Counted(families["product_list"], "product_list")
    checked = T.Checked(T.dim_product_rows(src.df), T.product_rejects(src.df))
    return _load_checked(wh, "dim_product", src, checked, load_id)


def load_dim_customer(wh: Warehouse, families, load_id: str | None = None) -> LoadResult:
    """Upsert customers: latest profile per user with the user's latest card, dates parsed."""
    load_id = load_id or _new_load_id()
    src = _Counted(families["user_data"], "user_data")
    upsert_table(wh, "dim_customer", T.dim_customer_rows(src.df, families["user_credit_card"]), load_id)
    return _finish(wh, "dim_customer", src, 0)


def fill_customer_jobs(wh: Warehouse, user_job: DataFrame, load_id: str | None = None) -> int:
    """Give every customer of dim_customer the job of their latest job row; returns how many customers changed.

    Title and level come from that one row, nulls included. Customers without a job row keep what they have, and users found only in
    the job exports are ignored. Nothing is written when no customer changes.
    """
    stored = wh.read("dim_customer")
    jobs = T.latest_jobs(user_job).withColumnsRenamed({"job_title": "new_title", "job_level": "new_level"})
    differs = ~(F.col("job_title").eqNullSafe(F.col("new_title")) & F.col("job_level").eqNullSafe(F.col("new_level")))
    changed = stored.join(jobs, "user_id").where(differs).withColumns({"job_title": F.col("new_title"), "job_level": F.col("new_level")})
    changed = written(changed.select(*stored.columns), "customer-jobs")
    count = changed.count()
    if count:
        upsert_table(wh, "dim_customer", changed, load_id or _new_load_id())
    return count


def _load_checked(wh: Warehouse, table: str, src: "_Counted", checked: T.Checked, load_id: str) -> LoadResult:
    rejected = _quarantine(wh, table, checked.rejected, load_id)
    upsert_table(wh, table, checked.rows, load_id)
    return _finish(wh, table, src, rejected)


def load_dim_merchant(wh: Warehouse, families, load_id: str | None = None) -> LoadResult:
    """Upsert merchants; rows with an unparseable creation date go to quarantine."""
    load_id = load_id or _new_load_id()
    src = _Counted(families["merchant_data"], "merchant_data")
    return _load_checked(wh, "dim_merchant", src, T.dim_merchant_rows(src.df), load_id)


def load_dim_staff(wh: Warehouse, families, load_id: str | None = None) -> LoadResult:
    """Upsert staff; rows with an unparseable creation date go to quarantine."""
    load_id = load_id or _new_load_id()
    src = _Counted(families["staff_data"], "staff_data")
    return _load_checked(wh, "dim_staff", src, T.dim_staff_rows(src.df), load_id)


def load_dim_campaign(wh: Warehouse, families, load_id: str | None = None) -> LoadResult:
    """Upsert campaigns with parsed discounts; null keys and overflowing discounts are skipped and kept aside."""
    load_id = load_id or _new_load_id()
    src = _Counted(families["campaign_data"], "campaign_data")
    return _load_checked(wh, "dim_campaign", src, T.dim_campaign_rows(src.df), load_id)


def load_fact_orders(wh: Warehouse, families, load_id: str | None = None) -> LoadResult:
    """Upsert orders: latest assignment per order with its latest delay and order details."""
    load_id = load_id or _new_load_id()
    src = _Counted(families["order_with_merchant_data"], "order_with_merchant_data")
    rows = T.fact_orders_rows(src.df, families["order_delay"], families["order_data"])
    upsert_table(wh, "fact_orders", rows, load_id)
    return _finish(wh, "fact_orders", src, 0)


def _order_keys(wh: Warehouse, families) -> DataFrame:
    return wh.read("fact_orders").select("order_id") if wh.exists("fact_orders") else T.order_keys(
        families["order_with_merchant_data"]
    )


def load_fact_campaign_transactions(
    wh: Warehouse, families, load_id: str | None = None, overwrite: bool = False
) -> LoadResult:
    """Append campaign transactions, checking orders against fact_orders and campaigns against dim_campaign."""
    load_id = load_id or _new_load_id()
    src = _Counted(families["transactional_campaign_data"], "transactional_campaign_data")
    campaigns = (
        wh.read("dim_campaign").select("campaign_id")
        if wh.exists("dim_campaign")
        else T.dim_campaign_rows(families["campaign_data"]).rows.select("campaign_id")
    )
    checked = T.campaign_transaction_rows(src.df, campaigns, _order_keys(wh, families))
    rejected = _quarantine(wh, "fact_campaign_transactions", checked.rejected, load_id)
    append_table(
        wh, "fact_campaign_transactions",
        lambda first: T.number_campaign_transactions(checked.rows, first), load_id, overwrite,
    )
    return _finish(wh, "fact_campaign_transactions", src, rejected)


def load_fact_line_items(
    wh: Warehouse, families, load_id: str | None = None, overwrite: bool = False, pairing: str = "position"
) -> LoadResult:
    """Append order lines, checking products against the catalogue and orders against fact_orders.

    ``pairing="position"`` pairs the feeds by position within each order; ``pairing="order_id"``
    pairs every price row of an order with every product row of it.
    """
    load_id = load_id or _new_load_id()
    src = _Counted(families["line_item_data_prices"], "line_item_data_prices")
    products = (
        wh.read("dim_product").select("product_id")
        if wh.exists("dim_product")
        else families["product_list"].select("product_id")
    )
    # The quarantine and the numbering both read the checked lines, so these are stored once.
    pairs = T.line_item_pairs(src.df, families["line_item_data_products"], pairing)
    checked = T.split_line_items(written(T.flag_line_items(pairs, products, _order_keys(wh, families)), "checked-lines"))
    rejected = _quarantine(wh, "fact_line_items", checked.rejected, load_id)
    append_table(
        wh, "fact_line_items", lambda first: T.number_line_items(checked.rows, first), load_id, overwrite
    )
    return _finish(wh, "fact_line_items", src, rejected)


DIMENSION_LOADS = {
    "dim_product": load_dim_product,
    "dim_customer": load_dim_customer,
    "dim_merchant": load_dim_merchant,
    "dim_staff": load_dim_staff,
    "dim_campaign": load_dim_campaign,
}
FACT_LOADS = {
    "fact_orders": load_fact_orders,
    "fact_campaign_transactions": load_fact_campaign_transactions,
    "fact_line_items": load_fact_line_items,
}


def report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [(r.table, r.input_rows, r.stored_rows, r.rejected_rows) for r in results]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def _run(wh: Warehouse, families, loads: dict, build_id: str | None, steps, overwrite: bool) -> list[LoadResult]:
    results = []
    for table, load in loads.items():
        if steps is not None and table not in steps:
            continue
        load_id = f"{build_id}.{table}" if build_id else None
        if load_id and load_id in wh.completed_loads(table):
            results.append(LoadResult(table, 0, 0, wh.read(table).count(), 0, skipped=True))
            continue
        kwargs = {"overwrite": overwrite} if table in ("fact_campaign_transactions", "fact_line_items") else {}
        results.append(load(wh, families, load_id, **kwargs))
    return results


def load_dimensions(wh: Warehouse, families, build_id: str | None = None, steps=None) -> list[LoadResult]:
    """Load product, customer, merchant, staff and campaign, in that order."""
    return _run(wh, families, DIMENSION_LOADS, build_id, steps, False)


def load_facts(
    wh: Warehouse, families, build_id: str | None = None, steps=None, overwrite: bool = False
) -> list[LoadResult]:
    """Load orders, then campaign transactions and line items, which reference the orders."""
    return _run(wh, families, FACT_LOADS, build_id, steps, overwrite)


TABLE_REPORT_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("stored_rows", LongType()), StructField("distinct_keys", LongType())]
)
ALL_TABLES = DIMENSIONS + FACTS


def table_report(wh: Warehouse) -> DataFrame:
    """One row per warehouse table: stored rows and distinct values of its key."""
    rows = []
    for table in ALL_TABLES:
        _, key = WAREHOUSE[table]
        r = wh.read(table).agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("k")).first()
        rows.append((table, int(r["n"]), int(r["k"])))
    return wh.spark.createDataFrame(rows, TABLE_REPORT_SCHEMA)


# Loads that can reject rows, with the first column of the input rows they reject.
QUARANTINED = {
    "dim_product": "product_id",
    "dim_merchant": "merchant_id",
    "dim_staff": "staff_id",
    "dim_campaign": "campaign_id",
    "fact_campaign_transactions": "order_id",
    "fact_line_items": "order_id",
}


def quarantine_report(wh: Warehouse) -> DataFrame:
    """Every row that any load rejected: the table it was meant for, its place in the source, key, first reason and load id."""
    kept = [
        wh.read(f"quarantine_{table}").select(
            F.lit(table).alias("table_name"), "source_file", "source_row", F.col(key).alias("key_value"),
            F.substring_index("reason", ",", 1).alias("reason"), "load_id",
        )
        for table, key in QUARANTINED.items()
        if wh.exists(f"quarantine_{table}")
    ]
    if not kept:
        raise FileNotFoundError(f"no load has run under {wh.root}")
    return reduce(DataFrame.unionByName, kept)


def row_counts(wh: Warehouse) -> dict[str, int]:
    return {t: wh.read(t).count() for t in ALL_TABLES}


INPUT_REPORT_SCHEMA = StructType(
    [StructField("load_name", StringType()), StructField("input_rows", LongType()), StructField("input_columns", IntegerType())]
)
