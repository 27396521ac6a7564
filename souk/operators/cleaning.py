"""Cleaning of the five raw exports.

Each cleaner turns missing-value tokens into NULL, keeps each repeated row
once, and then normalises its columns.  Repeats are found before any
normalising, so rows that differ only in e-mail case both survive.  A numeric
column is compared by value when it holds a number (``1.5`` equals ``1.50``)
and by its text otherwise.

Repeat removal is one hash aggregate over all columns; its map-side partial
aggregate collapses repeats before the shuffle, and a whole row is never a hot
key, so the shuffle stays balanced however skewed single columns are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions import (
    clamp,
    fill_missing,
    normalize_email,
    null_missing,
    parse_iso_timestamp,
    parse_number,
    round_cents,
    truncate_to_int,
)
from souk.sources.tables import POSITION

# Columns that hold numbers as text, per raw table.
NUMBER_COLUMNS = {
    "vendors": ("rating",),
    "products": ("price", "stock"),
    "customers": (),
    "orders": ("total_amount",),
    "payments": ("amount",),
}


def _num(name: str) -> str:
    return f"{name}__number"


def _text(name: str) -> str:
    return f"{name}__text"


def missing_as_null(df: DataFrame) -> DataFrame:
    """Every text column with missing-value tokens turned into NULL."""
    return df.select(*[
        null_missing(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def distinct_rows(df: DataFrame, number_columns=()) -> DataFrame:
    """Keep each row once, comparing ``number_columns`` by value when numeric.

    A numeric column comes back as two columns: ``<c>__number`` (the parsed
    value) and ``<c>__text`` (the text when it is not a number).  When the
    input carries a source position, the earliest one is kept.
    """
    keys: list[Column] = []
    for name in df.columns:
        if name == POSITION:
            continue
        if name in number_columns:
            value = parse_number(F.col(name))
            keys.append(value.alias(_num(name)))
            keys.append(F.when(value.isNull(), F.col(name)).alias(_text(name)))
        else:
            keys.append(F.col(name))
    if POSITION in df.columns:
        return df.groupBy(*keys).agg(F.min(POSITION).alias(POSITION))
    return df.select(*keys).distinct()


def _keep_position(df: DataFrame) -> list[str]:
    return [POSITION] if POSITION in df.columns else []


def clean_vendors(raw: DataFrame) -> DataFrame:
    """Distinct rows; lower-case and strip e-mails; city NULL -> 'Unknown';
    rating parsed, clamped to [0, 5] and rounded to cents (NULL stays NULL)."""
    d = distinct_rows(missing_as_null(raw), NUMBER_COLUMNS["vendors"])
    return d.select(
        "id",
        "name",
        normalize_email("email").alias("email"),
        fill_missing("city", "Unknown").alias("city"),
        round_cents(clamp(F.col(_num("rating")), 0.0, 5.0)).alias("rating"),
        "joined_date",
        *_keep_position(d),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Distinct rows; price parsed, NULL -> 0, rounded (negatives stay); stock
    parsed, NULL -> 0, truncated toward zero; category NULL -> 'Uncategorized'."""
    d = distinct_rows(missing_as_null(raw), NUMBER_COLUMNS["products"])
    return d.select(
        "id",
        "name",
        fill_missing("category", "Uncategorized").alias("category"),
        round_cents(fill_missing(F.col(_num("price")), 0.0)).alias("price"),
        "vendor_id",
        truncate_to_int(fill_missing(F.col(_num("stock")), 0.0)).alias("stock"),
        *_keep_position(d),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Distinct rows; lower-case and strip e-mails; city NULL -> 'Unknown'."""
    d = distinct_rows(missing_as_null(raw))
    return d.select(
        "id",
        "name",
        normalize_email("email").alias("email"),
        fill_missing("city", "Unknown").alias("city"),
        "joined_date",
        *_keep_position(d),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Distinct rows; drop rows whose amount is missing, junk or negative;
    round amounts; parse order dates (bad ones NULL, row kept); add
    ``order_month`` and ``order_year``."""
    return finish_orders(distinct_orders(raw))


def distinct_orders(raw: DataFrame) -> DataFrame:
    """The first step of ``clean_orders``: repeats removed, amount parsed
    into ``total_amount__number``."""
    return distinct_rows(missing_as_null(raw), NUMBER_COLUMNS["orders"])


def negative_amount(distinct: DataFrame):
    """On ``distinct_orders`` rows: the amount is below zero."""
    return F.col(_num("total_amount")) < 0


def finish_orders(d: DataFrame) -> DataFrame:
    """The rest of ``clean_orders`` after ``distinct_orders``."""
    amount = F.col(_num("total_amount"))
    order_date = parse_iso_timestamp("order_date")
    return (
        d.filter(amount >= 0)
        .select(
            "id",
            "customer_id",
            "vendor_id",
            order_date.alias("order_date"),
            "status",
            round_cents(amount).alias("total_amount"),
            *_keep_position(d),
        )
        .select(
            "id", "customer_id", "vendor_id", "order_date", "status", "total_amount",
            F.month("order_date").alias("order_month"),
            F.year("order_date").alias("order_year"),
            *_keep_position(d),
        )
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Distinct rows; amount parsed, NULL -> 0, rounded (negatives stay);
    payment dates parsed like order dates."""
    d = distinct_rows(missing_as_null(raw), NUMBER_COLUMNS["payments"])
    return d.select(
        "id",
        "order_id",
        "method",
        "status",
        round_cents(fill_missing(F.col(_num("amount")), 0.0)).alias("amount"),
        parse_iso_timestamp("payment_date").alias("payment_date"),
        *_keep_position(d),
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Distinct rows; a missing quantity is 1 and a missing price comes from the
    subtotal (half cents away from zero).  Rows without a quantity of 1 or more
    and a price of 0 or more are dropped.  The subtotal is always recomputed."""
    items = distinct_rows(raw).withColumn("quantity", F.coalesce("quantity", F.lit(1))).filter(F.col("quantity") >= 1)
    price = F.coalesce("unit_price", F.round(F.col("subtotal") / F.col("quantity"), 2)).cast("decimal(12,2)")
    return items.withColumn("unit_price", price).filter(F.col("unit_price") >= 0).select(
        "id", "order_id", "product_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(22,2)").alias("subtotal"),
        *_keep_position(raw),
    )


CLEANERS = {
    "vendors": clean_vendors,
    "products": clean_products,
    "customers": clean_customers,
    "orders": clean_orders,
    "payments": clean_payments,
}


def parse_order_amounts(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows, repeats included, with ``total_amount`` parsed to a
    double as the order cleaner parses it, but not rounded or filtered."""
    return raw_orders.withColumn("total_amount", parse_number(null_missing("total_amount")))


def audit_counts(table_name: str, raw: DataFrame) -> DataFrame:
    """One audit row for one table, computed in a single pass over its repeats-free rows."""
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    d = distinct_rows(missing_as_null(raw.drop(POSITION) if POSITION in raw.columns else raw),
                      NUMBER_COLUMNS[table_name])
    if table_name == "orders":
        amount = F.col(_num("total_amount"))
        after = d.agg(F.count_if(amount >= 0).alias("rows_after"),
                      F.count_if(amount < 0).alias("negative_amounts"))
    else:
        after = d.agg(F.count(F.lit(1)).alias("rows_after"),
                      F.lit(None).cast("long").alias("negative_amounts"))
    rows_before = before.scalar()
    return after.select(
        F.lit(table_name).alias("table_name"),
        rows_before.alias("rows_before"),
        F.col("rows_after"),
        (rows_before - F.col("rows_after")).alias("rows_dropped"),
        F.col("negative_amounts"),
    )


def cleaning_audit(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after cleaning, rows dropped, and (orders
    only) repeats-free rows whose amount is below zero.

    ``raw_tables`` maps vendors, products, customers, orders and payments to
    their raw exports.
    """
    parts = [audit_counts(name, raw_tables[name]) for name in CLEANERS if name in raw_tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
