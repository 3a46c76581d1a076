"""The shop warehouse: staging, events, current state, dimensions and facts.

Every model is a function of the raw change log (a DataFrame with the raw-log
schema). Models compose lazily, so Catalyst sees the whole lineage of a mart and
prunes columns and pushes the topic filters down to the raw-log scan; repeated
sub-plans inside one mart share their exchanges.

Lineage::

    raw - stg_* - int_*_events -+- int_*_current      (all five entities)
                                +- dim_customers, dim_products
    fct_orders      <- int_orders_current,      dim_customers, calendar
    fct_order_items <- int_order_items_current, fct_orders, dim_products
    fct_payments    <- int_payments_current,    fct_orders, dim_customers, calendar
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.asof import point_in_time_join
from tidemark.operators.calendar import DEFAULT_END, DEFAULT_START, attach_date_key
from tidemark.operators.history import scd2
from tidemark.operators.joins import inherit_from_parent
from tidemark.operators.latest import latest_state
from tidemark.operators.staging import canonical_events, stage
from tidemark.spec import CUSTOMERS, MONEY, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, EntitySpec


def staged(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """``stg_<entity>_cdc``: one typed row per raw record of the entity's topic."""
    return stage(raw, spec)


def events(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """``int_<entity>_events``: one row image per non-tombstone record."""
    return canonical_events(stage(raw, spec), spec)


def current(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """``int_<entity>_current``: latest state per id by log position, deletes included."""
    return latest_state(events(raw, spec), spec.key)


def live(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Current rows that are not deleted."""
    return current(raw, spec).where(~F.col("is_deleted"))


# Surrogate key and creation-time column names of the two type-2 dimensions.
DIMENSION_NAMES = {"customers": ("customer_sk", "customer_created_at"),
              "products": ("product_sk", "product_created_at")}


def scd2_dimension(entity_events: DataFrame, spec: EntitySpec) -> DataFrame:
    """Type-2 dimension of ``spec`` from its canonical events."""
    sk, created = DIMENSION_NAMES[spec.name]
    return scd2(entity_events, spec.key, list(spec.tracked), sk, list(spec.tracked), created)


def dim_customers(raw: DataFrame) -> DataFrame:
    return scd2_dimension(events(raw, CUSTOMERS), CUSTOMERS)


def dim_products(raw: DataFrame) -> DataFrame:
    return scd2_dimension(events(raw, PRODUCTS), PRODUCTS)


def fct_orders(raw: DataFrame,
               dim_cust: DataFrame | None = None,
               calendar_start: str = DEFAULT_START, calendar_end: str = DEFAULT_END,
               orders_current: DataFrame | None = None) -> DataFrame:
    """Orders in their latest state with the customer version valid at creation."""
    dim_cust = dim_customers(raw) if dim_cust is None else dim_cust
    orders = current(raw, ORDERS) if orders_current is None else orders_current
    j = point_in_time_join(orders, dim_cust, "customer_id", "customer_id", "created_at",
                           ["customer_sk"])
    j = attach_date_key(j, "created_at", "order_date_sk", calendar_start, calendar_end)
    return j.select("order_id", "customer_sk", "customer_id", "status", "total_amount",
                    "order_date_sk", F.col("created_at").alias("order_created_at"),
                    F.col("updated_at").alias("order_updated_at"), "is_deleted")


def fct_order_items(raw: DataFrame,
                    orders_fact: DataFrame | None = None,
                    dim_prod: DataFrame | None = None,
                    items_current: DataFrame | None = None) -> DataFrame:
    """Items in their latest state, with the order's customer version and the
    product version valid when the order was created."""
    orders_fact = fct_orders(raw) if orders_fact is None else orders_fact
    dim_prod = dim_products(raw) if dim_prod is None else dim_prod
    items = current(raw, ORDER_ITEMS) if items_current is None else items_current
    j = inherit_from_parent(items, orders_fact, "order_id", "order_id",
                            ["customer_sk", "customer_id", "order_date_sk", "order_created_at"])
    j = point_in_time_join(j, dim_prod, "product_id", "product_id", "order_created_at",
                           ["product_sk"])
    line = (F.col("quantity") * F.col("unit_price")).cast(T.DecimalType(23, 2))
    return j.select("order_item_id", "order_id", "customer_sk", "customer_id", "product_sk",
                    "product_id", "order_date_sk", "order_created_at", "quantity", "unit_price",
                    line.alias("line_amount"), "is_deleted")


def fct_payments(raw: DataFrame,
                 orders_fact: DataFrame | None = None,
                 dim_cust: DataFrame | None = None,
                 calendar_start: str = DEFAULT_START, calendar_end: str = DEFAULT_END,
                 payments_current: DataFrame | None = None) -> DataFrame:
    """Payments in their latest state, with the order's customer and the customer
    version valid when the payment was created (which may differ from the order's)."""
    dim_cust = dim_customers(raw) if dim_cust is None else dim_cust
    orders_fact = fct_orders(raw, dim_cust=dim_cust) if orders_fact is None else orders_fact
    pays = current(raw, PAYMENTS) if payments_current is None else payments_current
    j = inherit_from_parent(pays, orders_fact, "order_id", "order_id", ["customer_id"])
    j = point_in_time_join(j, dim_cust, "customer_id", "customer_id", "created_at",
                           ["customer_sk"])
    j = attach_date_key(j, "created_at", "payment_date_sk", calendar_start, calendar_end)
    ok = F.when(F.col("status") == F.lit("successful"), F.col("amount")) \
        .otherwise(F.lit(0).cast(MONEY))
    return j.select("payment_id", "order_id", "customer_id", "customer_sk", "payment_method",
                    "status", "payment_date_sk", F.col("created_at").alias("payment_created_at"),
                    "amount", ok.cast(MONEY).alias("successful_amount"), "is_deleted")
