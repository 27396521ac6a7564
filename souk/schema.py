"""Table layouts: the raw exports as they arrive and the typed warehouse tables.

A warehouse table is described by a ``TableSpec``: column types, which columns
may be NULL, text length limits, value ranges, allowed values, defaults for
absent columns, unique keys and foreign keys.  The loader checks incoming rows
against the spec instead of relying on a database to refuse them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw exports
# Ids are 64-bit; every other exported column arrives as text, except the
# bridge table of order items, which its source already types.

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_vendors": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("joined_date", T.StringType()),
    ]),
    "raw_products": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("stock", T.StringType()),
    ]),
    "raw_customers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("joined_date", T.StringType()),
    ]),
    "raw_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.StringType()),
    ]),
    "raw_order_items": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("subtotal", T.DecimalType(12, 2)),
    ]),
    "raw_payments": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("payment_date", T.StringType()),
    ]),
}

# The cleaned tables as the ETL writes them.
CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "vendors": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("rating", T.DoubleType()), T.StructField("joined_date", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()), T.StructField("price", T.DoubleType()),
        T.StructField("vendor_id", T.LongType()), T.StructField("stock", T.IntegerType()),
    ]),
    "customers": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("joined_date", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("customer_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()), T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()), T.StructField("total_amount", T.DoubleType()),
        T.StructField("order_month", T.IntegerType()), T.StructField("order_year", T.IntegerType()),
    ]),
    "payments": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("order_id", T.LongType()),
        T.StructField("method", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()), T.StructField("payment_date", T.TimestampNTZType()),
    ]),
}

# Records of the order topic, laid out as a Kafka source delivers them.
ORDER_EVENT_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
])

# The JSON payload of one order event.  Every field may be absent.
ORDER_EVENT_PAYLOAD = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("status", T.StringType()),
])

# ------------------------------------------------------------ warehouse specs

ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "upi", "net_banking", "wallet", "cod")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")


@dataclass(frozen=True)
class Column:
    name: str
    type: T.DataType
    nullable: bool = False
    max_length: int | None = None
    minimum: float | None = None
    maximum: float | None = None
    allowed: tuple[str, ...] | None = None
    default: str | None = None  # a Spark SQL expression, used only for an absent column


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"
    cascades: bool = True  # whether deleting a parent row deletes its child rows


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    unique_keys: tuple[tuple[str, ...], ...] = (("id",),)
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


_ID = Column("id", T.LongType())

VENDORS = TableSpec(
    "vendors",
    (
        _ID,
        Column("name", T.StringType(), max_length=200),
        Column("email", T.StringType(), max_length=200),
        Column("city", T.StringType(), nullable=True, max_length=100),
        Column("rating", T.DecimalType(3, 2), nullable=True, minimum=0, maximum=5),
        Column("joined_date", T.DateType(), default="current_date()"),
    ),
    unique_keys=(("id",), ("email",)),
)

PRODUCTS = TableSpec(
    "products",
    (
        _ID,
        Column("name", T.StringType(), max_length=300),
        Column("category", T.StringType(), max_length=100),
        Column("price", T.DecimalType(10, 2), minimum=0),
        Column("vendor_id", T.LongType()),
        Column("stock", T.IntegerType(), minimum=0, default="0"),
    ),
    foreign_keys=(ForeignKey("vendor_id", "vendors"),),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _ID,
        Column("name", T.StringType(), max_length=200),
        Column("email", T.StringType(), max_length=200),
        Column("city", T.StringType(), nullable=True, max_length=100),
        Column("joined_date", T.DateType(), default="current_date()"),
    ),
    unique_keys=(("id",), ("email",)),
)

ORDERS = TableSpec(
    "orders",
    (
        _ID,
        Column("customer_id", T.LongType()),
        Column("vendor_id", T.LongType()),
        Column("order_date", T.TimestampNTZType(), default="localtimestamp()"),
        Column("status", T.StringType(), max_length=30, allowed=ORDER_STATUSES, default="'pending'"),
        Column("total_amount", T.DecimalType(12, 2), minimum=0),
        Column("order_month", T.IntegerType(), nullable=True),
        Column("order_year", T.IntegerType(), nullable=True),
    ),
    foreign_keys=(ForeignKey("customer_id", "customers"), ForeignKey("vendor_id", "vendors")),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _ID,
        Column("order_id", T.LongType()),
        Column("product_id", T.LongType()),
        Column("quantity", T.IntegerType(), minimum=1, default="1"),
        Column("unit_price", T.DecimalType(10, 2), minimum=0),
        Column("subtotal", T.DecimalType(12, 2), minimum=0),
    ),
    foreign_keys=(ForeignKey("order_id", "orders"), ForeignKey("product_id", "products")),
)

PAYMENTS = TableSpec(
    "payments",
    (
        _ID,
        Column("order_id", T.LongType()),
        Column("method", T.StringType(), max_length=50, allowed=PAYMENT_METHODS),
        Column("status", T.StringType(), max_length=30, allowed=PAYMENT_STATUSES, default="'pending'"),
        Column("amount", T.DecimalType(12, 2), minimum=0),
        Column("payment_date", T.TimestampNTZType(), default="localtimestamp()"),
    ),
    foreign_keys=(ForeignKey("order_id", "orders"),),
)

DAILY_SALES_SUMMARY = TableSpec(
    "daily_sales_summary",
    (
        _ID,
        Column("summary_date", T.DateType()),
        Column("vendor_id", T.LongType(), nullable=True),
        Column("total_orders", T.IntegerType(), default="0"),
        Column("total_revenue", T.DecimalType(14, 2), default="0"),
        Column("avg_order_value", T.DecimalType(10, 2), nullable=True),
        Column("top_category", T.StringType(), nullable=True, max_length=100),
    ),
    unique_keys=(("id",), ("summary_date", "vendor_id")),
    foreign_keys=(ForeignKey("vendor_id", "vendors", cascades=False),),
)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in (VENDORS, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, DAILY_SALES_SUMMARY)
}

# Tables the loader fills, parents first.
LOAD_ORDER = ("vendors", "products", "customers", "orders", "payments")
