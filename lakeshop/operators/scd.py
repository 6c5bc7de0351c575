"""Type-4 slowly changing dimensions: a current table plus a separate,
append-only table of superseded rows.

The current table is the dimension's columns kept up to date by ordered
replay (:func:`lakeshop.operators.apply.read_ordered`).  History holds the
**before** image of every update and delete, stamped with the change's event
time; it does not depend on the current table, so both can be computed from
the same batch independently and written under the same batch id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import instant_to_utc_ntz, millis_to_utc_ntz
from ..tables import CATEGORIES, CUSTOMERS, ORDER_STATUSES, PRODUCTS, SELLERS, Table
from .changes import valid


@dataclass(frozen=True)
class Dimension:
    name: str
    table: Table
    # (source field in the image, dimension column, snapshot column)
    mapping: tuple[tuple[str, str, str], ...]

    @property
    def key(self) -> str:
        return self.mapping[0][1]

    @property
    def columns(self) -> list[str]:
        return [m[1] for m in self.mapping]

    def from_snapshot(self, snapshot: DataFrame) -> DataFrame:
        """The dimension's start rows built from the snapshot table."""
        return snapshot.select(*[F.col(s).alias(d) for _, d, s in self.mapping])

    def image(self, side: str) -> F.Column:
        t = self.table
        return F.struct(*[F.col(f"{side}.{src}").cast(t.column(s).rest_type).alias(d)
                          for src, d, s in self.mapping])


DIMENSIONS: dict[str, Dimension] = {d.name: d for d in (
    Dimension("customer", CUSTOMERS, (("CustomerID", "customer_id", "customer_id"),
                                      ("Name", "customer_name", "name"))),
    Dimension("seller", SELLERS, (("SellerID", "seller_id", "seller_id"),
                                  ("Name", "seller_name", "name"))),
    Dimension("category", CATEGORIES, (("CategoryID", "category_id", "category_id"),
                                       ("CategoryName", "category_name", "category_name"))),
    Dimension("product", PRODUCTS, (("ProductID", "product_id", "product_id"),
                                    ("Name", "product_name", "name"),
                                    ("CategoryID", "category_id", "category_id"),
                                    ("SellerID", "seller_id", "seller_id"))),
    Dimension("order_status", ORDER_STATUSES, (("StatusID", "status_id", "status_id"),
                                               ("StatusName", "status_name", "status_name"))),
)}


def dimension_events(decoded: DataFrame, dim: Dimension) -> DataFrame:
    """Valid events of the dimension's table, narrowed to its columns."""
    ev = valid(decoded.where(F.col("source_table") == dim.table.source))
    img = F.when(F.col("op") == "d", dim.image("before")).otherwise(dim.image("after"))
    return ev.select(F.col("entity_key").alias("key"), "op", "ts_ms", "partition", "offset",
                     img.alias("image"))


def history_rows(decoded: DataFrame, dim: Dimension, stamp: str = "event",
                 include_inserts: bool = False, skip_unchanged: bool = False) -> DataFrame:
    """The before image of each valid update or delete, with change type and time.

    ``decoded`` must already hold each message once.  ``stamp="event"`` dates
    a row by the change's ``ts_ms``; ``"processing"`` by when the batch ran,
    for consumers that want load time.  ``include_inserts`` also records the
    after image of inserts and snapshot reads as ``INSERT``;
    ``skip_unchanged`` drops updates that change none of the dimension's
    columns.
    """
    ev = valid(decoded.where(F.col("source_table") == dim.table.source))
    ops = ["u", "d"] + (["c", "r"] if include_inserts else [])
    ev = ev.where(F.col("op").isin(*ops)
                  & F.when(F.col("op").isin("c", "r"), F.col("after_key").isNotNull())
                  .otherwise(F.col("before_key").isNotNull()))
    if skip_unchanged:
        same = F.lit(True)
        for src, _, _ in dim.mapping:
            same = same & F.col(f"before.{src}").eqNullSafe(F.col(f"after.{src}"))
        ev = ev.where(~((F.col("op") == "u") & same))
    image = F.when(F.col("op").isin("c", "r"), dim.image("after")).otherwise(dim.image("before"))
    change_type = (F.when(F.col("op") == "u", "UPDATE").when(F.col("op") == "d", "DELETE")
                   .otherwise("INSERT"))
    return ev.select(
        image.alias("b"), change_type.alias("change_type"),
        (millis_to_utc_ntz("ts_ms") if stamp == "event"
         else instant_to_utc_ntz(F.current_timestamp())).alias("change_time"), "partition", "offset",
    ).select("b.*", "change_type", "change_time", "partition", "offset")
