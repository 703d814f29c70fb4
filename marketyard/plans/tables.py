"""The content of each warehouse table, as lazy DataFrames built from the raw families.

These builders hold the cleaning and deduplication rules; ``plans.load`` adds the write semantics
(create, upsert or append, key checks, quarantines, reports) and the reports in ``plans.reports``
compose over the same builders, so a report and a load never disagree.

Rules shared by all loads:

* *Latest wins*: per key, the last row in source order sets every other column, even to null.
  Keys are exact text. Taking the latest row of each input before joining gives the same table as
  joining first and deduplicating after, without the fan-out.
* Text timestamps parse per row from a fixed list of layouts (``functions.parse_timestamp``).
* References may dangle; facts quarantine orphans instead of failing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from marketyard.functions import (
    add_days,
    flag_strict,
    int_from_digits,
    money_overflows,
    null_if_missing,
    parse_percent,
    parse_timestamp,
    to_money,
)
from marketyard.operators.conform import default_missing_column, rename_drop_columns
from marketyard.operators.ordering import SOURCE_ORDER, dense_index, latest_per_key
from marketyard.operators.pairing import clean_price_feed, pair_by_order, pair_cross_by_order
from marketyard.operators.integrity import flag_orphans, split_flagged, split_orphans
from marketyard.schemas import (
    DIM_CAMPAIGN,
    DIM_CUSTOMER,
    DIM_MERCHANT,
    DIM_PRODUCT,
    DIM_STAFF,
    FACT_CAMPAIGN_TRANSACTIONS,
    FACT_LINE_ITEMS,
    FACT_ORDERS,
)

# Markers the merchant and staff exports use for a missing value (any case).
PARTY_MISSING_TOKENS = ("N/A", "NaT", "NULL", "NaN", "None")
# Delay exports that name the column delay_minutes carry the same day counts; the name is mapped, not the unit.
DELAY_RENAMES = {"delay_minutes": "delay_in_days"}
# Older order exports name the date of the order this way.
ORDER_RENAMES = {"order_date": "transaction_date"}
# The largest discount that decimal(5,2) holds.
MAX_DISCOUNT = 999.99


def optional(df: DataFrame, name: str, dtype: DataType | str = "string") -> Column:
    """Column ``name`` of ``df``, or a typed null when the family lacks it."""
    if name in df.columns:
        return F.col(f"`{name}`")
    return F.lit(None).cast(dtype)


def _project(df: DataFrame, schema, exprs: dict[str, Column]) -> DataFrame:
    cols = []
    for f in schema.fields:
        e = exprs.get(f.name, optional(df, f.name, f.dataType))
        cols.append(e.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# ---------------------------------------------------------------- dimensions


def dim_product_rows(product_list: DataFrame) -> DataFrame:
    """One row per product_id: its latest catalogue row; price NaN or null as null, else decimal(10,2).

    Rows with a price beyond decimal(10,2) are left out; ``product_rejects`` lists them.
    """
    latest = latest_per_key(
        product_list.where(~money_overflows("price")).select("product_id", "product_name", optional(product_list, "product_type").alias("product_type"),
                            "price", *SOURCE_ORDER),
        ["product_id"],
    )
    return _project(latest.where(F.col("product_id").isNotNull()), DIM_PRODUCT, {"price": to_money("price")})


def product_rejects(product_list: DataFrame) -> DataFrame:
    """Catalogue rows whose price the dimension cannot hold."""
    return product_list.where(money_overflows("price")).select(
        *SOURCE_ORDER, "product_id", "price", F.lit("price_overflow").alias("reason")
    )


def latest_jobs(jobs: DataFrame) -> DataFrame:
    """Each user's latest job row: user_id, job_title, job_level, copied as text."""
    rows = jobs.select("user_id", optional(jobs, "job_title").alias("job_title"), optional(jobs, "job_level").alias("job_level"), *SOURCE_ORDER)
    return latest_per_key(rows, ["user_id"]).drop(*SOURCE_ORDER)


def dim_customer_rows(user_data: DataFrame, cards: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """One row per user_id of the profiles: latest profile with the user's latest card.

    ``name`` always comes from the profile; users only in the card or job family are ignored. Without ``jobs``, the
    job columns are null.
    """
    profile_cols = [f.name for f in DIM_CUSTOMER.fields if f.name in user_data.columns]
    users = latest_per_key(user_data.select(*profile_cols, *SOURCE_ORDER), ["user_id"]).drop(*SOURCE_ORDER)
    card = latest_per_key(
        cards.select(
            "user_id",
            optional(cards, "credit_card_number").alias("credit_card_number"),
            optional(cards, "issuing_bank").alias("issuing_bank"),
            *SOURCE_ORDER,
        ),
        ["user_id"],
    ).drop(*SOURCE_ORDER)
    joined = users.where(F.col("user_id").isNotNull()).join(card, "user_id", "left")
    if jobs is not None:
        joined = joined.drop("job_title", "job_level").join(latest_jobs(jobs), "user_id", "left")
    return _project(
        joined,
        DIM_CUSTOMER,
        {
            "creation_date": parse_timestamp(optional(joined, "creation_date")),
            "birthdate": F.to_date(parse_timestamp(optional(joined, "birthdate"))),
        },
    )


@dataclass
class Checked:
    """Rows a dimension accepts (one per key) and input rows it rejects, with a reason."""

    rows: DataFrame
    rejected: DataFrame


def _party_rows(raw: DataFrame, key: str, schema) -> Checked:
    text_cols = [f.name for f in schema.fields if f.name != key and f.name in raw.columns]
    cleaned = raw.select(
        F.col(key),
        *[null_if_missing(c, PARTY_MISSING_TOKENS).alias(c) for c in text_cols],
        *SOURCE_ORDER,
    )
    created = parse_timestamp(optional(cleaned, "creation_date"))
    bad_date = optional(cleaned, "creation_date").isNotNull() & created.isNull()
    marked = cleaned.withColumn("reason", F.when(bad_date, F.lit("bad_creation_date")))
    rejected = marked.where(F.col("reason").isNotNull())
    good = marked.where(F.col("reason").isNull()).drop("reason")
    latest = latest_per_key(good, [key]).where(F.col(key).isNotNull())
    return Checked(
        _project(latest, schema, {"creation_date": parse_timestamp(optional(latest, "creation_date"))}),
        rejected,
    )


def dim_merchant_rows(merchant_data: DataFrame) -> Checked:
    """Merchants: missing markers become null; a present but unparseable creation date is rejected."""
    return _party_rows(merchant_data, "merchant_id", DIM_MERCHANT)


def dim_staff_rows(staff_data: DataFrame) -> Checked:
    """Staff: as merchants."""
    return _party_rows(staff_data, "staff_id", DIM_STAFF)


def campaign_rejects(campaign_data: DataFrame) -> DataFrame:
    """Campaign rows the dimension cannot hold: a null key, or a discount above 999.99 points."""
    parsed = parse_percent("discount")
    reason = F.when(F.col("campaign_id").isNull(), F.lit("null_key")).when(parsed > MAX_DISCOUNT, F.lit("discount_overflow"))
    return (
        campaign_data.select(*SOURCE_ORDER, "campaign_id", F.col("discount").cast("string").alias("discount"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def dim_campaign_rows(campaign_data: DataFrame) -> Checked:
    """Campaigns with the discount in percentage points as decimal(5,2); rejects kept aside."""
    parsed = campaign_data.withColumn("discount_points", parse_percent("discount"))
    ok = F.col("campaign_id").isNotNull() & F.coalesce(F.col("discount_points") <= MAX_DISCOUNT, F.lit(True))
    good = parsed.where(ok).select(
        "campaign_id",
        optional(parsed, "campaign_name").alias("campaign_name"),
        optional(parsed, "campaign_description").alias("campaign_description"),
        "discount_points",
        *SOURCE_ORDER,
    )
    latest = latest_per_key(good, ["campaign_id"])
    rows = _project(latest, DIM_CAMPAIGN, {"discount": F.col("discount_points").try_cast("decimal(5,2)")})
    return Checked(rows, campaign_rejects(campaign_data))


# ---------------------------------------------------------------- facts


def fact_orders_rows(
    assignments: DataFrame, delays: DataFrame, orders: DataFrame, delay_renames: dict[str, str] = DELAY_RENAMES
) -> DataFrame:
    """One row per order_id of the assignments, with the latest assignment, delay and order row.

    merchant_id and staff_id come unchecked from the latest assignment; delay_in_days from the
    latest delay report (null when none); user_id and dates from the latest order export, with
    estimated_arrival = transaction_date + the day count of the arrival text.
    """
    a = latest_per_key(
        assignments.select("order_id", optional(assignments, "merchant_id").alias("merchant_id"),
                           optional(assignments, "staff_id").alias("staff_id"), *SOURCE_ORDER),
        ["order_id"],
    ).drop(*SOURCE_ORDER)
    delays = rename_drop_columns(delays, delay_renames)
    orders = rename_drop_columns(orders, ORDER_RENAMES)
    d = latest_per_key(
        delays.select("order_id", optional(delays, "delay_in_days", "bigint").alias("delay_in_days"), *SOURCE_ORDER),
        ["order_id"],
    ).drop(*SOURCE_ORDER)
    o = latest_per_key(
        orders.select("order_id", optional(orders, "user_id").alias("user_id"),
                      optional(orders, "transaction_date").alias("transaction_date"),
                      optional(orders, "estimated_arrival").alias("estimated_arrival"), *SOURCE_ORDER),
        ["order_id"],
    ).drop(*SOURCE_ORDER)
    joined = a.where(F.col("order_id").isNotNull()).join(d, "order_id", "left").join(o, "order_id", "left")
    ts = parse_timestamp("transaction_date")
    return _project(
        joined,
        FACT_ORDERS,
        {
            "transaction_date": ts,
            "estimated_arrival": add_days(ts, int_from_digits("estimated_arrival")),
            # Text exports write a count beside missing ones as "2.0".
            "delay_in_days": F.col("delay_in_days").try_cast("double").try_cast("int"),
        },
    )


def order_keys(assignments: DataFrame) -> DataFrame:
    """The order ids the order fact holds."""
    return assignments.select("order_id")


def campaign_transaction_rows(
    transactions: DataFrame, campaign_keys: DataFrame, known_orders: DataFrame
) -> Checked:
    """Parsed campaign transactions, split into loadable rows and orphans.

    availed follows ``flag_strict``; a family exported without the column counts as availed.
    Rows keep their source columns so that keys can follow source order.
    """
    ts = parse_timestamp(optional(transactions, "transaction_date"))
    exported_flag = "availed" in transactions.columns
    transactions = default_missing_column(transactions, "availed", True)
    availed = flag_strict("availed") if exported_flag else F.col("availed")
    parsed = transactions.select(
        *SOURCE_ORDER,
        optional(transactions, "order_id").alias("order_id"),
        optional(transactions, "campaign_id").alias("campaign_id"),
        ts.alias("transaction_date"),
        add_days(ts, int_from_digits(optional(transactions, "estimated_arrival"))).alias("estimated_arrival"),
        availed.alias("availed"),
    )
    accepted, rejected = split_orphans(
        parsed,
        [("order_id", known_orders, "unknown_order"), ("campaign_id", campaign_keys, "unknown_campaign")],
    )
    return Checked(accepted, rejected)


def number_campaign_transactions(accepted: DataFrame, first_key: int = 1) -> DataFrame:
    """Give loaded transactions keys first_key, first_key + 1, ... in source order."""
    ids = dense_index(accepted, list(SOURCE_ORDER), "transaction_id", start=first_key)
    return _project(ids, FACT_CAMPAIGN_TRANSACTIONS, {})


def line_item_pairs(prices: DataFrame, products: DataFrame, pairing: str = "position") -> DataFrame:
    """Order lines from the two feeds, with price as decimal(10,2) and quantity as int.

    ``pairing="position"`` pairs the k-th price row with the k-th product row of each order;
    ``pairing="order_id"`` pairs every price row of an order with every product row of it (the
    join on the order alone). The ordering columns (``k`` or ``i``, ``j``) and the place of the price
    row in its source are kept; ``price_overflow`` marks prices beyond the type.
    """
    cleaned = clean_price_feed(prices.select("order_id", "price", "quantity", *SOURCE_ORDER))
    if pairing == "position":
        pairs = pair_by_order(cleaned, products)
        order_cols = [F.col("k")]
    elif pairing == "order_id":
        pairs = pair_cross_by_order(cleaned, products)
        order_cols = [F.col("i"), F.col("j")]
    else:
        raise ValueError(f"unknown pairing {pairing!r}")
    return pairs.select(
        "order_id", *order_cols, "product_id",
        to_money("price").alias("price"),
        F.col("quantity").cast("int").alias("quantity"),
        money_overflows("price").alias("price_overflow"), *SOURCE_ORDER,
    )


def flag_line_items(pairs: DataFrame, product_keys: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Paired lines with the ``reason`` to reject them: an unknown order or product or too large a price; null for loadable lines."""
    return flag_orphans(
        pairs,
        [("order_id", known_orders, "unknown_order"), ("product_id", product_keys, "unknown_product")],
        faults=[(F.col("price_overflow"), "price_overflow")],
    ).drop("price_overflow")


def split_line_items(flagged: DataFrame, keep_source: bool = False) -> Checked:
    """Loadable and rejected lines of :func:`flag_line_items`.

    ``keep_source`` leaves the place of the price row with loadable lines too.
    """
    accepted, rejected = split_flagged(flagged)
    return Checked(accepted if keep_source else accepted.drop(*SOURCE_ORDER), rejected)


def line_item_rows(pairs: DataFrame, product_keys: DataFrame, known_orders: DataFrame, keep_source: bool = False) -> Checked:
    """Split paired lines into loadable lines and those with an unknown order or product or too large a price."""
    return split_line_items(flag_line_items(pairs, product_keys, known_orders), keep_source)


def number_line_items(accepted: DataFrame, first_key: int = 1) -> DataFrame:
    """Give loaded lines keys first_key, ... ordered by order_id, then position within the order."""
    order = [F.col("order_id")] + [F.col(c) for c in ("k", "i", "j") if c in accepted.columns]
    ids = dense_index(accepted, order, "line_item_id", start=first_key)
    return _project(ids, FACT_LINE_ITEMS, {})


class StarSchema:
    """The warehouse tables as lazy DataFrames over one set of families, for reports and models.

    Generated keys of the append facts need a global numbering; reports that do not read those keys
    use the unnumbered lines and transactions, which skips that pass.
    """

    def __init__(self, families):
        self.families = families
        self._memo: dict[str, object] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dim_product_rows(self.families["product_list"]))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get(
            "dim_customer",
            lambda: dim_customer_rows(self.families["user_data"], self.families["user_credit_card"]),
        )

    @property
    def dim_campaign(self) -> DataFrame:
        return self._get("dim_campaign", lambda: dim_campaign_rows(self.families["campaign_data"]).rows)

    @property
    def fact_orders(self) -> DataFrame:
        f = self.families
        return self._get(
            "fact_orders",
            lambda: fact_orders_rows(f["order_with_merchant_data"], f["order_delay"], f["order_data"]),
        )

    @property
    def line_items(self) -> DataFrame:
        """Loaded order lines without generated keys: order_id, k, product_id, price, quantity."""
        f = self.families

        def build():
            pairs = line_item_pairs(f["line_item_data_prices"], f["line_item_data_products"])
            return line_item_rows(pairs, f["product_list"].select("product_id"),
                                  order_keys(f["order_with_merchant_data"])).rows

        return self._get("line_items", build)

    @property
    def campaign_transactions(self) -> DataFrame:
        """Loaded campaign transactions without generated keys, source columns kept."""
        f = self.families

        def build():
            return campaign_transaction_rows(
                f["transactional_campaign_data"],
                self.dim_campaign.select("campaign_id"),
                order_keys(f["order_with_merchant_data"]),
            ).rows

        return self._get("campaign_transactions", build)

    @property
    def fact_campaign_transactions(self) -> DataFrame:
        return self._get("fact_campaign_transactions", lambda: number_campaign_transactions(self.campaign_transactions))

    @property
    def fact_line_items(self) -> DataFrame:
        return self._get("fact_line_items", lambda: number_line_items(self.line_items))
