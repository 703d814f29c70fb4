"""Runnable jobs: each takes a SparkSession and the folder holding the raw family tables
(``<folder>/<family>.parquet``) and returns its result as a DataFrame.

Jobs that stage or load write under a fresh folder of :func:`marketyard.session.new_run_dir`, so
each run starts from an empty warehouse, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.operators.ordering import SOURCE_ORDER
from marketyard.plans import extract as E
from marketyard.plans import load as L
from marketyard.plans import models as M
from marketyard.plans import quality as Q
from marketyard.plans import reports as R
from marketyard.plans import tables as T
from marketyard.plans.mart import publish_sales_mart, sales_rows
from marketyard.plans.warehouse_build import build_warehouse as _build
from marketyard.schemas import FAMILIES
from marketyard.session import new_run_dir
from marketyard.sources.tables import Families
from marketyard.warehouse import Warehouse


def _families(spark: SparkSession, root: str) -> Families:
    return Families(spark, root)


def _staged(spark: SparkSession, root: str, job, table: str) -> DataFrame:
    staging = new_run_dir(spark, "staging")
    job(_families(spark, root), staging)
    return E.read_staged(spark, staging, table)


def _staged_report(spark: SparkSession, root: str, job) -> DataFrame:
    staging = new_run_dir(spark, "staging")
    return E._report(spark, job(_families(spark, root), staging))


# ------------------------------------------------------------------ extract


def extract_business(spark: SparkSession, root: str) -> DataFrame:
    """The staged product catalogue: every catalogue row once, columns unchanged."""
    return _staged(spark, root, E.extract_business, "product_list")


def extract_customers(spark: SparkSession, root: str) -> DataFrame:
    """Stage profiles and cards; one report row per staged table."""
    return _staged_report(spark, root, E.extract_customers)


def extract_enterprise(spark: SparkSession, root: str) -> DataFrame:
    """Stage order assignments, merchants and staff; one report row per staged table."""
    return _staged_report(spark, root, E.extract_enterprise)


def extract_marketing(spark: SparkSession, root: str) -> DataFrame:
    """Stage every campaign file and the campaign transactions; one report row per staged table."""
    return _staged_report(spark, root, E.extract_marketing)


def extract_line_items(spark: SparkSession, root: str) -> DataFrame:
    """The staged order_product_list: total quantity per order line group, with its sorted position."""
    df = _staged(spark, root, E.extract_line_items, "order_product_list")
    return df.select("order_id", "product_id", "product_name", "price", "quantity", "row_index").orderBy("row_index")


def extract_orders(spark: SparkSession, root: str) -> DataFrame:
    """The staged orders with the estimated arrival reduced to its digits."""
    df = _staged(spark, root, E.extract_orders, "output_order_data")
    return df.select("order_id", "user_id", "transaction_date", "estimated_arrival", *SOURCE_ORDER)


def extract_order_delays(spark: SparkSession, root: str) -> DataFrame:
    """The staged order delays, unchanged."""
    df = _staged(spark, root, E.extract_order_delays, "order_delays")
    return df.select("order_id", "delay_in_days", *SOURCE_ORDER)


def extract_all_departments(spark: SparkSession, root: str) -> DataFrame:
    """Run all seven extract jobs; one row per staged table with its stored rows."""
    return E.extract_all_departments(spark, _families(spark, root), new_run_dir(spark, "staging"))


# ------------------------------------------------------------------ loads


def _load_into_empty(spark: SparkSession, root: str, load, table: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    load(wh, _families(spark, root))
    return wh.read(table)


def load_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """dim_product loaded into an empty warehouse."""
    return _load_into_empty(spark, root, L.load_dim_product, "dim_product")


def load_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """dim_customer loaded into an empty warehouse."""
    return _load_into_empty(spark, root, L.load_dim_customer, "dim_customer")


def backfill_customer_jobs(spark: SparkSession, root: str) -> DataFrame:
    """dim_customer loaded without jobs, then filled from the staged job exports."""
    fam, staging = _families(spark, root), new_run_dir(spark, "staging")
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    L.load_dim_customer(wh, fam)
    E.extract_customer_jobs(fam, staging)
    L.fill_customer_jobs(wh, E.read_staged(spark, staging, "user_job"))
    return wh.read("dim_customer")


def load_dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    """dim_merchant loaded into an empty warehouse; bad creation dates quarantined."""
    return _load_into_empty(spark, root, L.load_dim_merchant, "dim_merchant")


def load_dim_staff(spark: SparkSession, root: str) -> DataFrame:
    """dim_staff loaded into an empty warehouse; bad creation dates quarantined."""
    return _load_into_empty(spark, root, L.load_dim_staff, "dim_staff")


def load_dim_campaign(spark: SparkSession, root: str) -> DataFrame:
    """dim_campaign loaded into an empty warehouse; unloadable rows reported aside."""
    return _load_into_empty(spark, root, L.load_dim_campaign, "dim_campaign")


def campaign_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Campaign rows the campaign dimension rejects, with the reason."""
    return T.campaign_rejects(_families(spark, root)["campaign_data"])


def load_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """fact_orders loaded into an empty warehouse."""
    return _load_into_empty(spark, root, L.load_fact_orders, "fact_orders")


def _load_with_parents(spark: SparkSession, root: str, fact: str, **kwargs) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    fam = _families(spark, root)
    L.load_dim_product(wh, fam)
    L.load_dim_campaign(wh, fam)
    L.load_fact_orders(wh, fam)
    L.FACT_LOADS[fact](wh, fam, **kwargs)
    return wh.read(fact)


def load_fact_campaign_transactions(spark: SparkSession, root: str) -> DataFrame:
    """fact_campaign_transactions appended to an empty warehouse after its parents are loaded."""
    return _load_with_parents(spark, root, "fact_campaign_transactions")


def load_fact_line_items(spark: SparkSession, root: str) -> DataFrame:
    """fact_line_items appended to an empty warehouse after its parents are loaded."""
    return _load_with_parents(spark, root, "fact_line_items")


def load_fact_line_items_order_pairing(spark: SparkSession, root: str) -> DataFrame:
    """fact_line_items paired on the order alone: every price row of an order with every product row of it."""
    return _load_with_parents(spark, root, "fact_line_items", pairing="order_id")


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load the five dimensions into an empty warehouse; one report row per dimension."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return L.report(spark, L.load_dimensions(wh, _families(spark, root)))


def load_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load the three facts (after the dimensions) into an empty warehouse; one report row per fact."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    fam = _families(spark, root)
    L.load_dimensions(wh, fam)
    return L.report(spark, L.load_facts(wh, fam))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Stage every family and load all eight tables; one row per table with rows and distinct keys."""
    return _build(spark, _families(spark, root), new_run_dir(spark, "build"))


def rebuild_warehouse_twice(spark: SparkSession, root: str) -> DataFrame:
    """Build twice into one warehouse: keyed tables keep one copy, append facts hold two."""
    from marketyard.plans.load import row_counts
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    target = new_run_dir(spark, "build")
    fam = _families(spark, root)
    _build(spark, fam, target)
    wh = Warehouse(spark, f"{target}/warehouse")
    first = row_counts(wh)
    _build(spark, fam, target)
    second = row_counts(wh)
    schema = StructType(
        [StructField("table_name", StringType()), StructField("rows_after_first", LongType()),
         StructField("rows_after_second", LongType())]
    )
    return spark.createDataFrame([(t, first[t], second[t]) for t in first], schema)


def resume_warehouse_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop a build after the order fact, restart it with the same id, and report the final tables."""
    from marketyard.plans.warehouse_build import STEPS

    target = new_run_dir(spark, "build")
    fam = _families(spark, root)
    cut = STEPS.index("fact_orders") + 1
    _build(spark, fam, target, build_id="resumable", steps=STEPS[:cut])
    return _build(spark, fam, target, build_id="resumable")


def load_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of each load's main input family, counted before any cleaning."""
    fam = _families(spark, root)
    mains = [
        ("dim_product", "product_list"), ("dim_customer", "user_data"), ("dim_merchant", "merchant_data"),
        ("dim_staff", "staff_data"), ("dim_campaign", "campaign_data"), ("fact_orders", "order_with_merchant_data"),
        ("fact_campaign_transactions", "transactional_campaign_data"), ("fact_line_items", "line_item_data_prices"),
    ]
    rows = [(load, fam[f].count(), len(fam[f].columns)) for load, f in mains]
    return spark.createDataFrame(rows, L.INPUT_REPORT_SCHEMA)


# ------------------------------------------------------------------ reports over the warehouse tables



def _star(spark: SparkSession, root: str) -> T.StarSchema:
    return T.StarSchema(_families(spark, root))


def build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per sold line, stored by month."""
    fam, star = _families(spark, root), _star(spark, root)
    customers = T.dim_customer_rows(fam["user_data"], fam["user_credit_card"], fam["user_job"])
    merchants, staff = T.dim_merchant_rows(fam["merchant_data"]).rows, T.dim_staff_rows(fam["staff_data"]).rows
    rows = sales_rows(star.fact_line_items, star.fact_orders, star.dim_product, customers, merchants, staff)
    return publish_sales_mart(Warehouse(spark, new_run_dir(spark, "mart")), rows)


def monthly_revenue_by_product_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, units, lines and orders per product type."""
    return R.monthly_revenue_by_product_type(_star(spark, root))


def merchant_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, units and revenue per merchant and month."""
    return R.merchant_monthly_sales(_star(spark, root))


def staff_order_handling(spark: SparkSession, root: str) -> DataFrame:
    """Per staff member: orders handled, revenue and delays."""
    return R.staff_order_handling(_star(spark, root))


def campaign_availment(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: transactions, availed count and rate, revenue of availed and other orders."""
    return R.campaign_availment(_star(spark, root))


def merchant_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: share of orders delayed and delay size."""
    return R.merchant_delay_stats(_star(spark, root))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, first and last order, units, spend and mean order value."""
    return R.customer_order_summary(_star(spark, root))


def top_products_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products by units within each product type."""
    return R.top_products_by_type(_star(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first order and how many order again in each later month."""
    return R.cohort_retention(_star(spark, root))


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many orders have each number of lines."""
    return R.basket_size_histogram(_star(spark, root))


def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and customers per country and customer type."""
    return R.segment_revenue(_star(spark, root))


def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of order value per month."""
    return R.order_value_percentiles(_star(spark, root))


def approx_customers_per_merchant_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per merchant and month."""
    return R.approx_customers_per_merchant_month(_star(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order-value quartiles, 90th and 99th percentile."""
    return R.approx_order_value_quantiles(_star(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift."""
    return R.products_bought_together(_star(spark, root))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Every row that the loads of a new warehouse reject, with the reason."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    fam = _families(spark, root)
    L.load_dimensions(wh, fam)
    L.load_facts(wh, fam)
    return L.quarantine_report(wh)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products selling at least one percent of all units, with their units."""
    fam = _families(spark, root)
    from marketyard.operators.pairing import clean_price_feed, pair_by_order

    pairs = pair_by_order(clean_price_feed(fam["line_item_data_prices"]), fam["line_item_data_products"])
    return R.approx_top_products(pairs)


def sample_orders_for_audit(spark: SparkSession, root: str) -> DataFrame:
    """A seeded one-percent sample of the order fact."""
    return R.sample_orders_for_audit(_star(spark, root))


def shared_card_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Card numbers registered by more than one customer."""
    return R.shared_card_numbers(_families(spark, root)["user_credit_card"])


def link_customers_by_shared_card(spark: SparkSession, root: str) -> DataFrame:
    """Households of customers linked, directly or through others, by shared card numbers."""
    fam = _families(spark, root)
    return R.link_customers_by_shared_card(fam["user_data"], fam["user_credit_card"])


# ------------------------------------------------------------------ quality and parsing


def parse_line_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Quantity text of every price row as an integer."""
    return Q.parse_line_quantities(_families(spark, root)["line_item_data_prices"])


def parse_campaign_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Campaign discount text as percentage points, and whether the campaign table can hold it."""
    return Q.parse_campaign_discounts(_families(spark, root)["campaign_data"])


def parse_order_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Mixed-layout order dates as timestamps without zone."""
    return Q.parse_order_timestamps(_families(spark, root)["order_data"])


def parse_arrival_days(spark: SparkSession, root: str) -> DataFrame:
    """Estimated arrival of orders as days and as a timestamp."""
    return Q.parse_arrival_days(_families(spark, root)["order_data"])


def parse_availed_flags(spark: SparkSession, root: str) -> DataFrame:
    """Availed text as strict and truthy booleans."""
    return Q.parse_availed_flags(_families(spark, root)["transactional_campaign_data"])


def normalize_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with every missing marker as a real null."""
    return Q.normalize_missing_values(_families(spark, root)["product_list"])


def conform_assignments_to_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order assignments projected onto the order fact columns."""
    return Q.conform_assignments_to_fact_orders(_families(spark, root)["order_with_merchant_data"])


def cast_prices_to_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Line prices cast to decimal(10,2), rounding half up, NaN as null."""
    return Q.cast_prices_to_decimal(_families(spark, root)["line_item_data_prices"])


def family_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per raw family: rows, keys, repeats, null keys and files."""
    fam = _families(spark, root)
    return Q.family_quality_scorecard(fam.only(FAMILIES), FAMILIES)


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per family and column: nulls, NaNs, blanks and missing-value tokens."""
    return Q.missing_value_profile(_families(spark, root).only(FAMILIES))


# Families that feed keyed tables, with their keys.
KEYED_FAMILIES = {
    "product_list": "product_id",
    "user_data": "user_id",
    "merchant_data": "merchant_id",
    "staff_data": "staff_id",
    "campaign_data": "campaign_id",
    "order_with_merchant_data": "order_id",
}


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and null keys in each family that feeds a keyed table."""
    return Q.key_violations(_families(spark, root).only(KEYED_FAMILIES), KEYED_FAMILIES)


def family_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The export files behind every raw family, with format, rows and rank."""
    return Q.family_file_inventory(_families(spark, root).only(FAMILIES))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Products whose catalogue rows disagree on price."""
    return Q.product_price_history(_families(spark, root)["product_list"])


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Product lines exported twice in a row within an order."""
    return Q.repeated_line_report(_families(spark, root)["line_item_data_products"])


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Assigned orders with no line in either line-item feed."""
    fam = _families(spark, root)
    return Q.orders_without_lines(fam["order_with_merchant_data"], fam["line_item_data_prices"], fam["line_item_data_products"])


def late_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order rows filed in an export later than their own month."""
    return Q.late_order_rows(_families(spark, root)["order_data"])


def customer_address_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose exported address changed."""
    return Q.customer_address_changes(_families(spark, root)["user_data"])


def orphan_line_item_products(spark: SparkSession, root: str) -> DataFrame:
    """Product lines naming products missing from the catalogue."""
    fam = _families(spark, root)
    return Q.orphan_line_item_products(fam["line_item_data_products"], fam["product_list"])


def orphan_line_item_orders(spark: SparkSession, root: str) -> DataFrame:
    """Lines of either feed whose order was never assigned."""
    fam = _families(spark, root)
    return Q.orphan_line_item_orders(fam["line_item_data_prices"], fam["line_item_data_products"], fam["order_with_merchant_data"])


def orphan_campaign_references(spark: SparkSession, root: str) -> DataFrame:
    """Campaign transactions naming an unknown campaign or order."""
    fam = _families(spark, root)
    return Q.orphan_campaign_references(fam["transactional_campaign_data"], fam["campaign_data"], fam["order_with_merchant_data"])


def unknown_order_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Order assignments naming merchants or staff missing from their families."""
    fam = _families(spark, root)
    return Q.unknown_order_assignments(fam["order_with_merchant_data"], fam["merchant_data"], fam["staff_data"])


def order_pairing_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per order: rows that pairing by order alone would give versus positional pairing."""
    fam = _families(spark, root)
    return Q.order_pairing_fanout(fam["line_item_data_prices"], fam["line_item_data_products"])


def customers_with_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row with every card row of the same user."""
    fam = _families(spark, root)
    return Q.customers_with_cards(fam["user_data"], fam["user_credit_card"])


def pair_line_items_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Each price row with the product row at the same position within its order."""
    from marketyard.operators.pairing import clean_price_feed, pair_by_order

    fam = _families(spark, root)
    pairs = pair_by_order(clean_price_feed(fam["line_item_data_prices"]), fam["line_item_data_products"])
    return pairs.select("order_id", F.col("k").cast("int"), "price", F.col("quantity").cast("int"), "product_id", "product_name")


def pair_line_items_global(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds sorted by order and paired row i to row i."""
    from marketyard.operators.pairing import clean_price_feed, pair_globally

    fam = _families(spark, root)
    pairs = pair_globally(clean_price_feed(fam["line_item_data_prices"]), fam["line_item_data_products"])
    return pairs.select("row_index", "order_id", "price", F.col("quantity").cast("int"), "product_id", "product_name", "product_order_id")


def index_line_items_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Every price row's dense position in the feed sorted by order, then source order."""
    from marketyard.operators.ordering import dense_index

    prices = _families(spark, root)["line_item_data_prices"].select(*SOURCE_ORDER, "order_id")
    order = [F.col("order_id").asc_nulls_last(), F.col("source_file"), F.col("source_row")]
    return dense_index(prices, order, "row_index").select(*SOURCE_ORDER, "order_id", "row_index")


def upsert_catalogue_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue files applied one upsert batch at a time; which file set each product."""
    return Q.upsert_catalogue_by_file(spark, _families(spark, root)["product_list"], new_run_dir(spark, "by-file"))


# ------------------------------------------------------------------ models and publishing



def predict_order_delay(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delivery delay for held-out orders."""
    return M.predict_order_delay(_star(spark, root))


def predict_campaign_availment(spark: SparkSession, root: str) -> DataFrame:
    """Availment scores for held-out campaign transactions."""
    return M.predict_campaign_availment(_star(spark, root))


def repeat_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Chance of ordering again in the last quarter, for held-out customers."""
    return M.repeat_purchase_propensity(_star(spark, root))


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend scores and a marketing segment per customer."""
    return M.customer_value_segments(_star(spark, root))


def publish_dimensions_to_database(spark: SparkSession, root: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Publish dim_product to a database table (twice, to show it upserts) and read it back.

    Without a ``url`` the table goes to an in-memory Derby database inside this JVM.
    """
    from marketyard.sources import database as D

    url = url or "jdbc:derby:memory:marketyard;create=true"
    properties = properties or {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    table = "DIM_PRODUCT_" + __import__("uuid").uuid4().hex[:8].upper()
    rows = T.dim_product_rows(_families(spark, root)["product_list"])
    D.publish_keyed(rows, url, table, "product_id", properties)
    D.publish_keyed(rows, url, table, "product_id", properties)
    back = D.read_table(spark, url, table, properties)
    return back.select([F.col(c).alias(c.lower()) for c in back.columns])
