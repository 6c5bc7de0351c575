"""Declarations of the shop's operational tables.

Each table is declared once: its snake_case columns with Spark types, the
CamelCase field names the source database uses (which also appear in change
events and CSV exports), its primary key, and the name of the source table
that names its change topic.  Every schema the library needs - the snapshot
schema, the JSON image inside a change event, the CSV schema of a landing
file - is derived from these declarations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Logical column kinds.  "money" is decimal(18,2) at rest and base64 text of
# the unscaled two's-complement integer inside change events; "ts" is a UTC
# timestamp_ntz at rest and ISO text inside change events and CSV files.
ID, INT, TEXT, MONEY, TS, BOOL, DOUBLE = "id", "int", "text", "money", "ts", "bool", "double"

MONEY_TYPE = T.DecimalType(18, 2)

_REST_TYPES = {
    ID: T.LongType(),
    INT: T.IntegerType(),
    TEXT: T.StringType(),
    MONEY: MONEY_TYPE,
    TS: T.TimestampNTZType(),
    BOOL: T.BooleanType(),
    DOUBLE: T.DoubleType(),
}

# How each kind is typed inside a JSON row image of a change event.
_JSON_TYPES = {
    ID: T.LongType(),
    INT: T.IntegerType(),
    TEXT: T.StringType(),
    MONEY: T.StringType(),
    TS: T.StringType(),
    BOOL: T.BooleanType(),
    DOUBLE: T.DoubleType(),
}


def snake_case(name: str) -> str:
    """CamelCase source name to the snake_case column name (CustomerID -> customer_id)."""
    s = re.sub(r"ID$", "Id", name)
    s = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", s)
    return s.lower()


@dataclass(frozen=True)
class Column:
    source: str
    kind: str
    max_length: int | None = None
    not_null: bool = False
    enum: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return snake_case(self.source)

    @property
    def rest_type(self) -> T.DataType:
        return _REST_TYPES[self.kind]

    @property
    def json_type(self) -> T.DataType:
        return _JSON_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    name: str
    source: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[tuple[str, str], ...] = ()
    # Fields that may appear in change events later than the snapshot schema.
    evolving: tuple[Column, ...] = field(default_factory=tuple)
    warehouse: bool = True

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def key_source(self) -> str:
        return self.columns[0].source

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self, with_evolving: bool = False) -> T.StructType:
        cols = self.columns + (self.evolving if with_evolving else ())
        return T.StructType([T.StructField(c.name, c.rest_type, True) for c in cols])

    def image_schema(self) -> T.StructType:
        """Schema of a row image inside a change event (source names, JSON types)."""
        cols = self.columns + self.evolving
        return T.StructType([T.StructField(c.source, c.json_type, True) for c in cols])

    def column(self, name: str) -> Column:
        for c in self.columns + self.evolving:
            if c.name == name:
                return c
        raise KeyError(name)


def _audit() -> tuple[Column, ...]:
    return (Column("CreatedAt", TS), Column("UpdatedAt", TS))


CATEGORIES = Table(
    "categories", "ProductCategories",
    (Column("CategoryID", ID), Column("CategoryName", TEXT, 50, True),
     Column("CategoryDescription", TEXT)) + _audit(),
)
ORDER_STATUSES = Table(
    "order_statuses", "OrderStatus",
    (Column("StatusID", ID), Column("StatusName", TEXT, 50, True),
     Column("StatusDescription", TEXT)) + _audit(),
)
PAYMENT_METHODS = Table(
    "payment_methods", "PaymentMethods",
    (Column("PaymentMethodID", ID), Column("MethodName", TEXT, 50, True),
     Column("MethodDescription", TEXT)) + _audit(),
)
SELLERS = Table(
    "sellers", "Sellers",
    (Column("SellerID", ID), Column("Name", TEXT, 100), Column("Email", TEXT, 100),
     Column("PhoneNumber", TEXT, 20)) + _audit(),
)
CUSTOMERS = Table(
    "customers", "Customers",
    (Column("CustomerID", ID), Column("Name", TEXT, 100), Column("Email", TEXT, 100),
     Column("PhoneNumber", TEXT, 20)) + _audit(),
)
PRODUCTS = Table(
    "products", "Products",
    (Column("ProductID", ID), Column("Name", TEXT, 100), Column("Description", TEXT),
     Column("Price", MONEY), Column("Cost", MONEY), Column("CategoryID", ID),
     Column("SellerID", ID)) + _audit(),
    foreign_keys=(("category_id", "categories"), ("seller_id", "sellers")),
    evolving=(Column("WeightKg", DOUBLE),),
)
SHOP_ORDERS = Table(
    "shop_orders", "Orders",
    (Column("OrderID", ID), Column("OrderNumber", TEXT, 50), Column("TotalAmount", MONEY),
     Column("StatusID", ID), Column("CustomerID", ID)) + _audit(),
    foreign_keys=(("status_id", "order_statuses"), ("customer_id", "customers")),
)
ORDER_ITEMS = Table(
    "order_items", "OrderItems",
    (Column("OrderItemID", ID), Column("OrderID", ID), Column("ProductID", ID),
     Column("Quantity", INT), Column("CurrentPrice", MONEY)) + _audit(),
    foreign_keys=(("order_id", "shop_orders"), ("product_id", "products")),
)
PAYMENTS = Table(
    "payments", "Payments",
    (Column("PaymentID", ID), Column("OrderID", ID), Column("PaymentMethodID", ID),
     Column("Amount", MONEY)) + _audit(),
    foreign_keys=(("order_id", "shop_orders"), ("payment_method_id", "payment_methods")),
)
REASONS = Table(
    "reasons", "Reasons",
    (Column("ReasonID", ID), Column("OrderID", ID, not_null=True),
     Column("ReasonType", TEXT, not_null=True, enum=("Cancellation", "Return")),
     Column("ReasonDescription", TEXT, not_null=True)) + _audit(),
    foreign_keys=(("order_id", "shop_orders"),),
)
# Tables the warehouse only copies; they reach us as change events or landing CSV.
REVIEWS = Table(
    "reviews", "Reviews",
    (Column("ReviewID", ID), Column("ProductID", ID), Column("CustomerID", ID),
     Column("Rating", INT), Column("Comment", TEXT)) + _audit(),
    warehouse=False,
)
ADDRESSES = Table(
    "addresses", "Addresses",
    (Column("AddressID", ID), Column("CustomerID", ID), Column("AddressLine", TEXT, 100),
     Column("City", TEXT, 50), Column("State", TEXT, 50), Column("ZipCode", TEXT, 20),
     Column("Country", TEXT, 50), Column("IsBillingAddress", BOOL),
     Column("IsShippingAddress", BOOL)) + _audit(),
    warehouse=False,
)
CART_ITEMS = Table(
    "cart_items", "CartItems",
    (Column("CartItemID", ID), Column("CartID", ID), Column("ProductID", ID),
     Column("Quantity", INT)) + _audit(),
    warehouse=False,
)

# The ten operational snapshot tables, parents before children.
SNAPSHOT_TABLES: dict[str, Table] = {
    t.name: t
    for t in (CATEGORIES, ORDER_STATUSES, PAYMENT_METHODS, SELLERS, CUSTOMERS, PRODUCTS,
              SHOP_ORDERS, ORDER_ITEMS, PAYMENTS, REASONS)
}

# Tables whose changes are streamed, by the source table name in the topic.
STREAMED_TABLES: dict[str, Table] = {
    t.source: t
    for t in (CUSTOMERS, SELLERS, CATEGORIES, PRODUCTS, ORDER_STATUSES, SHOP_ORDERS,
              ORDER_ITEMS, REASONS, PAYMENTS)
}

# Every table that can appear on the change topics, including ones the
# warehouse does not keep.
TOPIC_TABLES: dict[str, Table] = {**STREAMED_TABLES, REVIEWS.source: REVIEWS}

# Tables that arrive only as landing CSV exports, by source name.
LANDING_TABLES: dict[str, Table] = {t.source: t for t in (ADDRESSES, REVIEWS, CART_ITEMS)}


def table(name: str) -> Table:
    """Look a table up by snake_case name or by source name."""
    if name in SNAPSHOT_TABLES:
        return SNAPSHOT_TABLES[name]
    for group in (TOPIC_TABLES, LANDING_TABLES):
        if name in group:
            return group[name]
    raise KeyError(name)


def union_image_schema(tables=None) -> T.StructType:
    """One JSON image schema covering the fields of several tables.

    Field names that occur in several tables carry the same JSON type, so a
    single parse serves a topic set that mixes tables.
    """
    seen: dict[str, T.StructField] = {}
    for t in (tables or TOPIC_TABLES.values()):
        for f in t.image_schema().fields:
            prev = seen.get(f.name)
            if prev is not None and prev.dataType != f.dataType:
                raise ValueError(f"field {f.name} has two JSON types")
            seen[f.name] = f
    return T.StructType(list(seen.values()))
