"""Reports over the marts: attributes as they were, live versions, small aggregates.

These read facts and dimensions and answer the questions the history exists for:
what a customer was called when an order was placed, what a product cost then,
which versions are live, how names changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.joins import star_join
from tidemark.operators.latest import top_one
from tidemark.spec import MONEY


def active_versions(dim: DataFrame) -> DataFrame:
    """Live rows of a type-2 dimension: current and not deleted."""
    return dim.where(F.col("is_current") & ~F.col("is_deleted"))


def active_customer_versions(dim_customers: DataFrame) -> DataFrame:
    return active_versions(dim_customers).select(
        "customer_sk", "customer_id", "email", "first_name", "last_name", "valid_from")


def active_product_versions(dim_products: DataFrame) -> DataFrame:
    return active_versions(dim_products).select(
        "product_sk", "product_id", "name", "category", "price", "valid_from")


def customer_version_changes(dim_customers: DataFrame) -> DataFrame:
    """Each earlier, non-deleted version paired with the customer's live version.

    Both sides are filters of one dimension joined on the customer id; a customer
    has one live version in a healthy history, so the join is linear in the
    number of past versions.
    """
    live = active_versions(dim_customers).select(
        F.col("customer_id").alias("_id"), F.col("customer_sk").alias("new_customer_sk"),
        F.col("email").alias("new_email"), F.col("first_name").alias("new_first_name"),
        F.col("last_name").alias("new_last_name"))
    past = dim_customers.where(~F.col("is_current") & ~F.col("is_deleted")).select(
        "customer_id", F.col("customer_sk").alias("old_customer_sk"),
        F.col("email").alias("old_email"), F.col("first_name").alias("old_first_name"),
        F.col("last_name").alias("old_last_name"),
        F.col("valid_from").alias("old_valid_from"), F.col("valid_to").alias("old_valid_to"))
    j = past.join(live, past["customer_id"] == live["_id"], "inner")
    return j.select("customer_id", "old_customer_sk", "new_customer_sk", "old_email", "new_email",
                    "old_first_name", "new_first_name", "old_last_name", "new_last_name",
                    "old_valid_from", "old_valid_to")


def order_customer_as_of(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders with the customer's attributes of the version they point to."""
    o = fct_orders.select("order_id", "customer_sk", "status", "total_amount",
                          "order_created_at", "is_deleted")
    return star_join(o, dim_customers, "customer_sk",
                     ["customer_id", "email", "first_name", "last_name", "valid_from"]).select(
        "order_id", "customer_sk", "status", "total_amount", "order_created_at", "is_deleted",
        "customer_id", "email", "first_name", "last_name", "valid_from")


def order_item_product_as_of(fct_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Items with the product's name, category and catalogue price of their version."""
    i = fct_items.select("order_item_id", "product_sk", "order_id", "quantity", "unit_price",
                         "line_amount", "is_deleted")
    return star_join(i, dim_products, "product_sk",
                     ["product_id", "name", "category", "price"]).select(
        "order_item_id", "product_sk", "order_id", "quantity", "unit_price", "line_amount",
        "is_deleted", "product_id", "name", "category", "price")


def payment_customer_as_of(fct_payments: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Payments with the customer's names of the version valid at payment time."""
    p = fct_payments.select("payment_id", "customer_sk", "order_id", "status", "amount",
                            "successful_amount", "payment_created_at", "is_deleted")
    return star_join(p, dim_customers, "customer_sk",
                     ["customer_id", "first_name", "last_name"]).select(
        "payment_id", "customer_sk", "order_id", "status", "amount", "successful_amount",
        "payment_created_at", "is_deleted", "customer_id", "first_name", "last_name")


def revenue_by_month_customer_as_of(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue and order count per calendar month and per customer name as it was
    when each order was placed (non-deleted orders with a customer version)."""
    o = fct_orders.where(~F.col("is_deleted")).select("customer_sk", "total_amount",
                                                      "order_created_at")
    j = star_join(o, dim_customers, "customer_sk", ["customer_id", "first_name", "last_name"])
    return (j.groupBy(F.year("order_created_at").alias("year"),
                      F.month("order_created_at").alias("month"),
                      "customer_id", "first_name", "last_name")
            .agg(F.sum("total_amount").cast(T.DecimalType(22, 2)).alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))


# --- per-order aggregates over live current state --------------------------

def order_totals(live_items: DataFrame) -> DataFrame:
    """Sum of ``quantity * unit_price`` per order with at least one live item."""
    amount = F.col("quantity") * F.col("unit_price")
    return live_items.groupBy("order_id").agg(F.sum(amount).cast(MONEY).alias("items_total"))


def paid_amounts(live_orders: DataFrame, live_payments: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Per live order, the sum of its successful payments (0.00 when none).

    ``keep`` carries more order columns along, so callers need not join back on
    the order id (which would lose orders whose id is NULL).
    """
    paid = (live_payments.where(F.col("status") == F.lit("successful"))
            .groupBy(F.col("order_id").alias("_oid")).agg(F.sum("amount").alias("_paid")))
    j = live_orders.select("order_id", *keep).join(paid, F.col("order_id") == F.col("_oid"), "left")
    return j.select("order_id", *keep,
                    F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY).alias("paid_amount"))


def order_child_counts(live_orders: DataFrame, live_items: DataFrame,
                       live_payments: DataFrame) -> DataFrame:
    """Per live order, its live item and payment counts (zero included).

    Children are counted per order first (map-side combined), so the joins see
    one row per order on each side.
    """
    items = live_items.groupBy(F.col("order_id").alias("_i")).agg(F.count(F.lit(1)).alias("_ni"))
    pays = live_payments.groupBy(F.col("order_id").alias("_p")).agg(F.count(F.lit(1)).alias("_np"))
    o = live_orders.select("order_id")
    j = o.join(items, o["order_id"] == items["_i"], "left").join(
        pays, o["order_id"] == pays["_p"], "left")
    return j.select("order_id", F.coalesce("_ni", F.lit(0)).cast("bigint").alias("item_count"),
                    F.coalesce("_np", F.lit(0)).cast("bigint").alias("payment_count"))


def payment_method_counts(live_payments: DataFrame) -> DataFrame:
    """Per order among live payments: attempts and exact distinct methods."""
    return live_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("payment_method").alias("methods"))


def last_payment_attempt(live_payments: DataFrame) -> DataFrame:
    """Per order, the live payment with the latest ``created_at`` (ties: greatest id)."""
    order = F.struct(F.col("created_at").isNotNull().alias("has_ts"), F.col("created_at"),
                     F.col("payment_id"))
    cols = ["payment_id", "payment_method", "status", "amount", "created_at"]
    return top_one(live_payments.select("order_id", *cols), ["order_id"], order, keep=cols) \
        .select("order_id", *cols)


def version_counts(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Versions and current versions per customer and per product."""
    def counts(dim, key, entity):
        return dim.groupBy(F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("is_current")).alias("current_versions")
        ).select(F.lit(entity).alias("entity"), "id", "versions", "current_versions")
    return counts(dim_customers, "customer_id", "customers").unionByName(
        counts(dim_products, "product_id", "products"))
