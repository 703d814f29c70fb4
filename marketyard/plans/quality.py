"""Data-quality reports and per-column parsing views over the raw families.

Each function keeps the source columns so every reported row can be traced to its export file.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from marketyard.functions import (
    MISSING_TOKENS,
    add_days,
    flag_strict,
    flag_truthy,
    int_from_digits,
    is_missing_token,
    nan_to_null,
    null_if_missing,
    parse_percent,
    parse_timestamp,
    money_overflows,
    to_money,
)
from marketyard.operators.conform import conform_to_schema
from marketyard.operators.ordering import SOURCE_ORDER, latest_per_key, number_within
from marketyard.plans.tables import MAX_DISCOUNT
from marketyard.schemas import FACT_ORDERS
from marketyard.sources.files import FORMATS, UnknownFormatError

SRC = list(SOURCE_ORDER)


# ---------------------------------------------------------------- parsing views


def parse_line_quantities(prices: DataFrame) -> DataFrame:
    return prices.select(*SRC, F.col("quantity").alias("quantity_text"), int_from_digits("quantity").alias("quantity"))


def parse_campaign_discounts(campaigns: DataFrame) -> DataFrame:
    d = parse_percent("discount")
    return campaigns.select(
        *SRC, F.col("discount").alias("discount_text"), d.alias("discount"),
        F.coalesce(d <= MAX_DISCOUNT, F.lit(True)).alias("fits"),
    )


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    return orders.select(*SRC, "order_id", "transaction_date", parse_timestamp("transaction_date").alias("transaction_ts"))


def parse_arrival_days(orders: DataFrame) -> DataFrame:
    days = int_from_digits("estimated_arrival")
    return orders.select(
        *SRC, "order_id", days.alias("arrival_days"),
        add_days(parse_timestamp("transaction_date"), days).alias("arrival_ts"),
    )


def parse_availed_flags(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        *SRC, F.col("availed").alias("availed_text"),
        flag_strict("availed").alias("availed"), flag_truthy("availed").alias("availed_truthy"),
    )


def normalize_missing_values(products: DataFrame) -> DataFrame:
    """Catalogue rows with every missing marker (null, empty text, NA-like tokens, NaN) as a real null."""
    return products.select(
        *SRC,
        *[null_if_missing(c).alias(c) for c in ("product_id", "product_name", "product_type")],
        nan_to_null("price").alias("price"),
    )


def conform_assignments_to_fact_orders(assignments: DataFrame) -> DataFrame:
    return conform_to_schema(assignments, FACT_ORDERS, required=["order_id"], keep=SRC)


def cast_prices_to_decimal(prices: DataFrame) -> DataFrame:
    """Each line's price as the warehouse stores it; rows with a price too large for it are left out."""
    fitting = prices.where(~money_overflows("price"))
    return fitting.select(*SRC, F.col("price").alias("price_in"), to_money("price").alias("price"))


# ---------------------------------------------------------------- family profiles


def _payload(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in SOURCE_ORDER]


def family_quality_scorecard(families: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Per family: rows, distinct keys, rows of repeated keys, exact repeat rows, null keys and files."""
    parts = []
    for name, key in keys.items():
        df = families[name]
        k = F.col(f"`{key}`")
        per_key = df.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        key_stats = per_key.groupBy(F.lit(name).alias("family")).agg(
            F.count(F.when(F.col("k").isNotNull(), 1)).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("repeated_key_rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        )
        distinct_rows = (
            df.select(*[F.col(f"`{c}`") for c in _payload(df)]).distinct()
            .groupBy(F.lit(name).alias("family")).agg(F.count(F.lit(1)).alias("distinct_rows"))
        )
        files = df.groupBy(F.lit(name).alias("family")).agg(F.countDistinct("source_file").alias("files"))
        parts.append(
            key_stats.join(distinct_rows, "family").join(files, "family").select(
                "family", F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
                F.col("repeated_key_rows").cast("bigint"),
                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeat_rows"),
                F.col("null_keys").cast("bigint"), F.col("files").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def missing_value_profile(families: Mapping[str, DataFrame]) -> DataFrame:
    """Per family and column: rows, nulls, NaNs, blank text and missing-value tokens (disjoint counts).

    One aggregate pass per family computes every column's counts; ``stack`` then turns the wide
    row into one row per column.
    """
    parts = []
    for name, df in families.items():
        aggs, names = [], []
        for f in df.schema.fields:
            if f.name in SOURCE_ORDER:
                continue
            c = F.col(f"`{f.name}`")
            is_text = isinstance(f.dataType, StringType)
            is_float = isinstance(f.dataType, (DoubleType, FloatType))
            blank = c.rlike(r"^\s*$") if is_text else F.lit(False)
            token = (~blank & is_missing_token(c, MISSING_TOKENS)) if is_text else F.lit(False)
            i = len(names)
            names.append(f.name)
            aggs += [
                F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
                F.count(F.when(F.isnan(c), 1)).alias(f"x{i}") if is_float else F.lit(0).cast("bigint").alias(f"x{i}"),
                F.count(F.when(blank, 1)).alias(f"b{i}"),
                F.count(F.when(token, 1)).alias(f"t{i}"),
            ]
        wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        pieces = ", ".join(
            f"'{n.replace(chr(39), chr(39) * 2)}', n{i}, x{i}, b{i}, t{i}" for i, n in enumerate(names)
        )
        long = wide.selectExpr(
            "rows", f"stack({len(names)}, {pieces}) as (column_name, nulls, nans, blanks, tokens)"
        )
        parts.append(long.select(
            F.lit(name).alias("family"), "column_name", F.col("rows").cast("bigint"),
            *[F.col(c).cast("bigint").alias(c) for c in ("nulls", "nans", "blanks", "tokens")],
        ))
    return reduce(DataFrame.unionByName, parts)


def key_violations(families: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Per family, key values held by more than one row, plus the null key when present."""
    parts = []
    for name, key in keys.items():
        df = families[name]
        row = F.struct(*[F.col(f"`{c}`") for c in _payload(df)])
        g = df.groupBy(F.col(f"`{key}`").cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(row).alias("distinct_rows")
        )
        parts.append(
            g.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
                F.lit(name).alias("family"), "key_value", "rows", F.col("distinct_rows").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def format_of(path_col) -> F.Column:
    ext = F.regexp_extract(path_col, r"\.([^./]+)$", 1)
    expr = None
    for e, fmt in FORMATS.items():
        expr = (F.when(ext == e, fmt) if expr is None else expr.when(ext == e, fmt))
    return expr


def family_file_inventory(families: Mapping[str, DataFrame]) -> DataFrame:
    """Per family and export file: format, rows, largest source_row and rank of the file by name."""
    parts = []
    for name, df in families.items():
        files = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.max("source_row").alias("max_row"))
        parts.append(files.select(F.lit(name).alias("family"), "source_file", format_of("source_file").alias("format"),
                                  "rows", F.col("max_row").cast("bigint")))
    allf = reduce(DataFrame.unionByName, parts)
    # One row per export file, so ranking files within a family is a small window.
    ranked = allf.withColumn("file_rank", F.row_number().over(Window.partitionBy("family").orderBy("source_file")).cast("int"))
    bad = ranked.where(F.col("format").isNull()).select("family", "source_file").limit(5).collect()
    if bad:
        raise UnknownFormatError(f"unknown file extensions: {[tuple(r) for r in bad]}")
    empty = [n for n, df in families.items() if df.limit(1).count() == 0]
    if empty:
        raise ValueError(f"families with no rows: {empty}")
    return ranked


# ---------------------------------------------------------------- history and repeats


def product_price_history(products: DataFrame) -> DataFrame:
    """Products whose priced catalogue rows carry two or more prices, with first and latest price.

    One aggregate per product: first and latest price are the min and max of a struct led by the
    source order, next to the distinct-price count, so the family is scanned once.
    """
    priced = products.where(F.col("price").isNotNull() & ~F.isnan("price")).select("product_id", "price", *SRC)
    ordered = F.struct(*SRC, "price")
    stats = priced.groupBy("product_id").agg(
        F.countDistinct("price").alias("distinct_prices"),
        F.count(F.lit(1)).alias("rows"),
        F.min(ordered).getField("price").alias("first_price"),
        F.max(ordered).getField("price").alias("latest_price"),
    )
    out = stats.where(F.col("distinct_prices") >= 2)
    return out.select(
        "product_id", "first_price", "latest_price", "distinct_prices", "rows",
        F.try_divide(F.lit(100.0) * (F.col("latest_price") - F.col("first_price")), F.col("first_price")).alias("change_pct"),
    )


def repeated_line_report(products: DataFrame) -> DataFrame:
    """Product rows equal (id and name, nulls equal) to the row just before them in the same order.

    Rows are numbered within their order; the previous row is found by joining on (order, k - 1),
    a join on a unique key, so no order has to be sorted in one task.
    """
    numbered = number_within(products.select("order_id", "product_id", "product_name", *SRC), ["order_id"], SRC, "k")
    prev = numbered.select(
        "order_id", (F.col("k") + 1).alias("k"), F.col("product_id").alias("p_id"), F.col("product_name").alias("p_name")
    )
    rep = numbered.join(prev, ["order_id", "k"]).where(
        F.col("product_id").eqNullSafe(F.col("p_id")) & F.col("product_name").eqNullSafe(F.col("p_name"))
    )
    return rep.select("order_id", *SRC, "product_id", F.col("k").cast("int"))


def orders_without_lines(assignments: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    latest = latest_per_key(assignments.select("order_id", "merchant_id", "staff_id", *SRC), ["order_id"])
    with_lines = prices.select("order_id").unionByName(products.select("order_id")).distinct()
    return latest.join(with_lines, "order_id", "left_anti").select("order_id", "merchant_id", "staff_id")


def late_order_rows(orders: DataFrame) -> DataFrame:
    """Order rows whose transaction month is earlier than the export month in their file name."""
    m = F.regexp_extract("source_file", r"order_data_([0-9]{4})_([0-9]{2})_", 0)
    y = F.regexp_extract("source_file", r"order_data_([0-9]{4})_([0-9]{2})_", 1)
    mo = F.regexp_extract("source_file", r"order_data_([0-9]{4})_([0-9]{2})_", 2)
    export = F.when(m != "", F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    t = orders.select(
        *SRC, "order_id",
        F.trunc(F.to_date(parse_timestamp("transaction_date")), "month").alias("event_month"),
        F.to_date(export).alias("export_month"),
    )
    t = t.withColumn("months_late", F.months_between("export_month", "event_month").cast("int"))
    return t.where(F.col("months_late") >= 1)


def customer_address_changes(users: DataFrame) -> DataFrame:
    """Customers whose profile rows carry two or more addresses, with first and latest street and city.

    One aggregate per user, as in :func:`product_price_history`.
    """
    addr = F.struct("street", "city", "state", "country")
    ordered = F.struct(*SRC, "street", "city")
    stats = users.groupBy("user_id").agg(
        F.countDistinct(addr).alias("addresses"),
        F.min(ordered).alias("first"),
        F.max(ordered).alias("latest"),
    ).where(F.col("addresses") >= 2)
    return stats.select(
        "user_id", F.col("addresses").cast("bigint"),
        F.col("first.street").alias("first_street"), F.col("first.city").alias("first_city"),
        F.col("latest.street").alias("latest_street"), F.col("latest.city").alias("latest_city"),
    )


# ---------------------------------------------------------------- orphans and fan-out


def orphan_line_item_products(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    known = catalogue.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti").select(
        *SRC, "order_id", "product_id"
    )


def orphan_line_item_orders(prices: DataFrame, products: DataFrame, assignments: DataFrame) -> DataFrame:
    # Hashing the order ids, each there once, takes far less memory than sorting the lines of both feeds.
    known = assignments.select("order_id").distinct().hint("shuffle_hash")
    feeds = prices.select(F.lit("prices").alias("feed"), *SRC, "order_id").unionByName(
        products.select(F.lit("products").alias("feed"), *SRC, "order_id")
    )
    return feeds.join(known, "order_id", "left_anti").select("feed", *SRC, "order_id")


def _flag_unknown(df: DataFrame, column: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias("__k")).where(F.col("__k").isNotNull()).distinct().withColumn("__hit", F.lit(True))
    j = df.join(keys, df[column] == keys["__k"], "left")
    return j.withColumn(flag, F.col(column).isNotNull() & F.col("__hit").isNull()).drop("__k", "__hit")


def orphan_campaign_references(transactions: DataFrame, campaigns: DataFrame, assignments: DataFrame) -> DataFrame:
    t = transactions.select(*SRC, "order_id", "campaign_id")
    t = _flag_unknown(t, "campaign_id", campaigns, "campaign_id", "unknown_campaign")
    t = _flag_unknown(t, "order_id", assignments, "order_id", "unknown_order")
    return t.where(F.col("unknown_campaign") | F.col("unknown_order"))


def unknown_order_assignments(assignments: DataFrame, merchants: DataFrame, staff: DataFrame) -> DataFrame:
    t = assignments.select(*SRC, "order_id", "merchant_id", "staff_id")
    t = _flag_unknown(t, "merchant_id", merchants, "merchant_id", "unknown_merchant")
    t = _flag_unknown(t, "staff_id", staff, "staff_id", "unknown_staff")
    return t.where(F.col("unknown_merchant") | F.col("unknown_staff"))


def order_pairing_fanout(prices: DataFrame, products: DataFrame) -> DataFrame:
    p = prices.groupBy("order_id").agg(F.count(F.lit(1)).alias("price_rows"))
    q = products.groupBy("order_id").agg(F.count(F.lit(1)).alias("product_rows"))
    j = p.join(q, "order_id", "full")
    pr, qr = F.coalesce("price_rows", F.lit(0)), F.coalesce("product_rows", F.lit(0))
    return j.select(
        "order_id", pr.cast("bigint").alias("price_rows"), qr.cast("bigint").alias("product_rows"),
        (pr * qr).cast("bigint").alias("cross_pairs"), pr.cast("bigint").alias("positional_pairs"),
    )


def customers_with_cards(users: DataFrame, cards: DataFrame) -> DataFrame:
    u = users.select("user_id", F.col("source_file").alias("user_source_file"), F.col("source_row").alias("user_source_row"), "name")
    c = cards.select(
        "user_id", F.col("source_file").alias("card_source_file"), F.col("source_row").alias("card_source_row"),
        "credit_card_number", "issuing_bank",
    )
    return u.join(c, "user_id", "left").select(
        "user_id", "user_source_file", "user_source_row", "name", "card_source_file", "card_source_row",
        "credit_card_number", "issuing_bank",
    )


def upsert_catalogue_by_file(spark, products: DataFrame, root: str) -> DataFrame:
    """Apply each catalogue file as one upsert batch in file-name order; track which file set each product.

    Each batch is committed to the table under ``root`` before the next is applied. The final rows
    equal the product dimension loaded from the whole family.
    """
    from marketyard.operators.integrity import check_primary_key
    from marketyard.operators.upsert import upsert
    from marketyard.warehouse import Warehouse

    wh = Warehouse(spark, root)
    table = "dim_product_by_file"
    files = [r[0] for r in products.select("source_file").distinct().orderBy("source_file").collect()]
    for i, f in enumerate(files):
        batch = latest_per_key(
            products.where(F.col("source_file") == f).select("product_id", "product_name", "product_type", "price", *SRC),
            ["product_id"],
        ).select("product_id", "product_name", "product_type", to_money("price").alias("price"),
                 F.col("source_file").alias("set_by_file"))
        current = wh.read(table) if wh.exists(table) else None
        merged = upsert(current, batch, "product_id")
        path = wh.write_pending(table, merged, "base", f"file{i:06d}")
        check_primary_key(spark.read.parquet(path), "product_id", table)
        wh.commit(path)
    return wh.read(table)
