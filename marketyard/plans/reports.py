"""Business reports over the warehouse tables.

Each report takes a :class:`~marketyard.plans.tables.StarSchema` (or its tables) and is one
declarative plan: per-order line totals are aggregated first (a partial aggregate, so hot products
and repeated lines combine before the shuffle) and then joined to the orders by ``order_id``.
A line's revenue is ``price * quantity`` when both are non-null, summed exactly as decimal(38,2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketyard.functions import card_digits
from marketyard.operators.ordering import dense_index
from marketyard.session import checkpoint_dir

MONEY_SUM = "decimal(38,2)"


def line_revenue() -> Column:
    return F.when(F.col("price").isNotNull() & F.col("quantity").isNotNull(), F.col("price") * F.col("quantity"))


def month_of(ts: Column | str) -> Column:
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def _zero_money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY_SUM)


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: lines, units (non-null quantities), revenue and whether any line had both price and quantity."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
        F.count(line_revenue()).alias("priced_lines"),
    )


def monthly_revenue_by_product_type(star) -> DataFrame:
    """Revenue, units, lines and orders per month and product type (lower-cased, trimmed)."""
    orders = star.fact_orders.where(F.col("transaction_date").isNotNull()).select(
        "order_id", month_of("transaction_date").alias("month")
    )
    types = star.dim_product.select("product_id", F.lower(F.trim("product_type")).alias("product_type"))
    lines = star.line_items.join(orders, "order_id").join(types, "product_id", "left")
    return lines.groupBy("month", "product_type").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        _zero_money(F.sum(line_revenue())).alias("revenue"),
    )


def _orders_with_totals(star) -> DataFrame:
    return star.fact_orders.join(order_totals(star.line_items), "order_id", "left")


def merchant_monthly_sales(star) -> DataFrame:
    """Orders, customers, units and revenue per merchant and month; orders without lines count with 0."""
    o = _orders_with_totals(star).where(F.col("transaction_date").isNotNull())
    return o.groupBy("merchant_id", month_of("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("user_id").alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        _zero_money(F.sum("revenue")).alias("revenue"),
    )


def staff_order_handling(star) -> DataFrame:
    """Per staff member: orders handled, their revenue, delayed orders and mean delay."""
    o = _orders_with_totals(star)
    return o.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _zero_money(F.sum("revenue")).alias("revenue"),
        F.count(F.when(F.col("delay_in_days") > 0, 1)).alias("delayed_orders"),
        F.avg("delay_in_days").cast("double").alias("mean_delay"),
    )


def merchant_delay_stats(star) -> DataFrame:
    """Per merchant: orders, delayed orders and their share, mean and largest delay."""
    o = star.fact_orders
    agg = o.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("delay_in_days") > 0, 1)).alias("delayed_orders"),
        F.avg("delay_in_days").cast("double").alias("mean_delay"),
        F.max("delay_in_days").cast("int").alias("max_delay"),
    )
    return agg.select(
        "merchant_id", "orders", "delayed_orders",
        (F.col("delayed_orders") / F.col("orders")).cast("double").alias("delayed_share"),
        "mean_delay", "max_delay",
    )


def customer_order_summary(star) -> DataFrame:
    """Per customer: orders, first and last order, units, revenue and mean order value."""
    o = _orders_with_totals(star).where(F.col("user_id").isNotNull())
    agg = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("transaction_date").alias("first_order"),
        F.max("transaction_date").alias("last_order"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        _zero_money(F.sum("revenue")).alias("revenue"),
    )
    return agg.withColumn("mean_order_value", F.col("revenue").cast("double") / F.col("orders"))


def top_products_by_type(star, top: int = 5) -> DataFrame:
    """The ``top`` products by units within each product type, ties by product_id."""
    units = (
        star.line_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
        .where(F.col("units") > 0)
    )
    named = units.join(
        star.dim_product.select("product_id", "product_name", F.lower(F.trim("product_type")).alias("product_type")),
        "product_id",
    )
    w = Window.partitionBy("product_type").orderBy(F.col("units").desc(), F.col("product_id"))
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("product_type", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "units")


def cohort_retention(star) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month."""
    o = star.fact_orders.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    active = o.select("user_id", month_of("transaction_date").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "user_id").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"), "user_id"
    )
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    return counts.join(sizes, "cohort").select(
        "cohort", "month_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def basket_size_histogram(star) -> DataFrame:
    """How many orders have each number of lines, and their share of all orders."""
    per_order = star.fact_orders.select("order_id").join(
        star.line_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines")), "order_id", "left"
    )
    hist = per_order.groupBy(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    # One row per distinct basket size, so the total over the histogram is a small window.
    total = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return hist.select("lines", "orders", (F.col("orders") / total).cast("double").alias("share"))


def segment_revenue(star) -> DataFrame:
    """Revenue and customers per country and customer type; unknown users in the null group."""
    o = _orders_with_totals(star).join(
        star.dim_customer.select("user_id", "country", F.lower(F.trim("user_type")).alias("user_type")),
        "user_id", "left",
    )
    return o.groupBy("country", "user_type").agg(
        F.countDistinct("user_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        _zero_money(F.sum("revenue")).alias("revenue"),
    )


def campaign_availment(star) -> DataFrame:
    """Per campaign: transactions, availed, rate, and revenue of orders with availed and other transactions."""
    tx = star.campaign_transactions.where(F.col("campaign_id").isNotNull())
    counts = tx.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("availed"), 1)).alias("availed"),
    )
    revenue = order_totals(star.line_items).select("order_id", "revenue")
    pairs = tx.where(F.col("order_id").isNotNull()).select("campaign_id", "order_id", "availed").distinct()
    by_kind = pairs.join(revenue, "order_id", "left").groupBy("campaign_id").agg(
        F.sum(F.when(F.col("availed"), F.col("revenue"))).alias("revenue_availed"),
        F.sum(F.when(~F.col("availed"), F.col("revenue"))).alias("revenue_other"),
    )
    out = counts.join(by_kind, "campaign_id", "left").join(
        star.dim_campaign.select("campaign_id", "discount"), "campaign_id", "left"
    )
    return out.select(
        "campaign_id", "discount", "transactions", "availed",
        (F.col("availed") / F.col("transactions")).cast("double").alias("availment_rate"),
        _zero_money(F.col("revenue_availed")).alias("revenue_availed"),
        _zero_money(F.col("revenue_other")).alias("revenue_other"),
    )


def order_values(star) -> DataFrame:
    """Orders with a transaction date and at least one priced line: order_id, month, value."""
    totals = order_totals(star.line_items).where(F.col("priced_lines") > 0)
    o = star.fact_orders.where(F.col("transaction_date").isNotNull()).select(
        "order_id", month_of("transaction_date").alias("month")
    )
    return o.join(totals, "order_id").select("order_id", "month", F.col("revenue").cast(MONEY_SUM).alias("value"))


def exact_percentiles(
    df: DataFrame, group: str, value: str, tiebreak: str, percents: Sequence[int], prefix: str = "p"
) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest value with at least X% of the group at or below it.

    Exact without gathering a group in one task: rows get a dense position in the global order
    (group, value, tiebreak) by range partitioning, a group's first position comes from a plain
    aggregate, and the value at rank ceil(X% * n) is picked by a join with those per-group targets.
    """
    ranked = dense_index(df.select(group, value, tiebreak), [F.col(group), F.col(value), F.col(tiebreak)], "__pos")
    stats = ranked.groupBy(group).agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("orders"))
    targets = stats.select(
        group, "orders", "__start",
        *[((F.col("orders") * x + 99) / 100).cast("bigint").alias(f"__t{x}") for x in percents],
    )
    joined = ranked.join(targets, group).withColumn("__rank", F.col("__pos") - F.col("__start") + 1)
    hit = F.lit(False)
    for x in percents:
        hit = hit | (F.col("__rank") == F.col(f"__t{x}"))
    picked = joined.where(hit)
    return picked.groupBy(group, "orders").agg(
        *[F.max(F.when(F.col("__rank") == F.col(f"__t{x}"), F.col(value))).alias(f"{prefix}{x}") for x in percents]
    )


def order_value_percentiles(star) -> DataFrame:
    """Exact median, 90th and 99th percentile of order value per month."""
    return exact_percentiles(order_values(star), "month", "value", "order_id", (50, 90, 99))


def approx_customers_per_merchant_month(star, lg_size: int = 14) -> DataFrame:
    """Distinct customers per merchant and month estimated with HyperLogLog sketches of up to 2^``lg_size`` registers.

    A sketch grows with the customers it has seen, so the many small groups take little memory. At the default size the relative
    error is below 1%.
    """
    o = star.fact_orders.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), lg_size)
    return o.groupBy("merchant_id", month_of("transaction_date").alias("month")).agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("customers_estimate")
    )


def approx_order_value_quantiles(star, accuracy: int = 10000) -> DataFrame:
    """Order-value quartiles, 90th and 99th percentile from a mergeable quantile sketch (rank error 1/accuracy)."""
    totals = order_totals(star.line_items).where(F.col("priced_lines") > 0)
    v = star.fact_orders.select("order_id").join(totals, "order_id").select(F.col("revenue").cast("double").alias("v"))
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    q = v.agg(F.count(F.lit(1)).alias("orders"), F.percentile_approx("v", probs, accuracy).alias("q"))
    return q.select("orders", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90", "q99"])])


def approx_top_products(pairs: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units reach ``share`` of all units sold, with their units.

    Units per product are a partial aggregate (one small row per product and task before the
    shuffle), which is exact and cheaper than a sketch here; the total is an aggregate over that
    per-product table.
    """
    per_product = pairs.groupBy("product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    total = per_product.agg(F.sum("units")).scalar()
    return per_product.where(F.col("product_id").isNotNull() & (F.col("units") >= total * share)).select(
        "product_id", F.col("units").cast("bigint").alias("units_estimate")
    )


def products_bought_together(star) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (lift).

    A product counts once an order. Lift is orders with both, times all orders, over the product of both
    products' orders; 1 is what chance would give.
    """
    held = star.line_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    one, other = (held.select("order_id", F.col("product_id").alias(n)) for n in ("product_a", "product_b"))
    both = one.join(other, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_both")
    )
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    of_a, of_b = (alone.select(F.col("product_id").alias(f"product_{n}"), F.col("orders").alias(f"orders_{n}")) for n in "ab")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    all_orders = held.agg(F.countDistinct("order_id")).scalar()
    return both.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both").cast("double") * all_orders / chance).alias("lift"),
    )


def sample_orders_for_audit(star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each order independently with probability ``fraction``, decided by a seeded hash of its id.

    A hash of (seed, order_id) does not depend on row order or partitioning, so the same seed on the
    same input always draws the same sample.
    """
    u = F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return star.fact_orders.where(u < fraction)


def shared_card_numbers(cards: DataFrame) -> DataFrame:
    """Card numbers (digits only) registered by two or more distinct users."""
    c = cards.select(card_digits("credit_card_number").alias("card_number"), "user_id").where(
        F.col("card_number").isNotNull() & F.col("user_id").isNotNull()
    )
    return (
        c.groupBy("card_number")
        .agg(F.countDistinct("user_id").alias("users"), F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .where(F.col("users") >= 2)
    )


def link_customers_by_shared_card(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Households: users connected directly or through others by a shared card number.

    Minimum-label propagation over the user-card graph: each round a card takes the smallest label
    of its users and each user the smallest label of its cards. Rounds repeat until no label moves;
    every round is checkpointed so the lineage stays short. The household id is the smallest user id
    in it (byte order).
    """
    checkpoint_dir(users.sparkSession)
    edges = (
        cards.select("user_id", card_digits("credit_card_number").alias("card"))
        .where(F.col("user_id").isNotNull() & F.col("card").isNotNull())
        .distinct()
        .checkpoint()
    )
    people = users.select("user_id").unionByName(cards.select("user_id")).where(F.col("user_id").isNotNull()).distinct()
    labels = people.select("user_id", F.col("user_id").alias("label")).checkpoint()
    while True:
        card_label = edges.join(labels, "user_id").groupBy("card").agg(F.min("label").alias("card_label"))
        offered = edges.join(card_label, "card").groupBy("user_id").agg(F.min("card_label").alias("offer"))
        nxt = (
            labels.join(offered, "user_id", "left")
            .select("user_id", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("moved"))
            .checkpoint()
        )
        moved = nxt.where(F.col("moved")).limit(1).count()
        labels = nxt.drop("moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("household_id"), "household_size")
