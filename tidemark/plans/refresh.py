"""Bring the marts up to date with new changes, without a full rebuild.

New changes name the rows they touch. A changed customer also touches their orders, a
changed order its items and payments, and a changed product the items that sold it.
Only these rows are computed again, from their whole history in the log; all others
are taken over from the old marts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_state
from tidemark.operators.lookup import record_id
from tidemark.plans import warehouse as W
from tidemark.plans.models import Models
from tidemark.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, EntitySpec


@dataclass(frozen=True)
class Refreshed:
    """One mart after a refresh: its new table, and the old and new rows of touched ids."""

    table: DataFrame
    kept: DataFrame
    before: DataFrame
    after: DataFrame


def saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_marts(log: DataFrame, folder: str) -> dict[str, DataFrame]:
    """All dimension and fact tables, written below ``folder``."""
    models = Models(log, target=folder)
    return {"dim_customers": models.dim_customers(), "dim_products": models.dim_products(),
            "fct_orders": models.fct_orders(),
            "fct_order_items": saved(models.fct_order_items(), f"{folder}/fct_order_items"),
            "fct_payments": saved(models.fct_payments(), f"{folder}/fct_payments")}


def _among(df: DataFrame, column: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is one of ``ids``, where NULL matches NULL."""
    return df.join(ids.toDF("_touched"), F.col(column).eqNullSafe(F.col("_touched")), how)


def refresh_marts(old: dict[str, DataFrame], log: DataFrame, new: DataFrame, folder: str) -> dict[str, Refreshed]:
    """Refresh the ``old`` marts with the ``new`` rows of ``log``; tables go below ``folder``."""

    def touched(spec: EntitySpec, *more: DataFrame) -> DataFrame:
        named = (new.where((F.col("kafka_topic") == spec.topic) & ~F.col("is_tombstone"))
                 .select(record_id().alias(spec.key)))
        return saved(reduce(DataFrame.union, more, named).distinct(), f"{folder}/touched/{spec.name}")

    def events(spec: EntitySpec, ids: DataFrame) -> DataFrame:
        rows = log.where(F.col("kafka_topic") == spec.topic).withColumn("_id", record_id())
        return W.events(_among(rows, "_id", ids).drop("_id"), spec)

    def replace(name: str, key: str, ids: DataFrame, rows: DataFrame) -> Refreshed:
        after = saved(rows, f"{folder}/changed/{name}")
        kept = _among(old[name], key, ids, "left_anti")
        return Refreshed(saved(kept.unionByName(after), f"{folder}/{name}"), kept,
                         _among(old[name], key, ids), after)

    def current(spec: EntitySpec, ids: DataFrame) -> DataFrame:
        return latest_state(events(spec, ids), spec.key)

    out = {}
    customers, products = touched(CUSTOMERS), touched(PRODUCTS)
    for name, spec, ids in (("dim_customers", CUSTOMERS, customers), ("dim_products", PRODUCTS, products)):
        out[name] = replace(name, spec.key, ids, W.scd2_dimension(events(spec, ids), spec))
    dim_customers, dim_products = out["dim_customers"].table, out["dim_products"].table

    orders = touched(ORDERS, _among(old["fct_orders"], "customer_id", customers).select("order_id"))
    out["fct_orders"] = replace("fct_orders", "order_id", orders, W.fct_orders(
        log, dim_cust=dim_customers, orders_current=current(ORDERS, orders)))
    fct_orders = out["fct_orders"].table

    sold = old["fct_order_items"]
    items = touched(ORDER_ITEMS, _among(sold, "order_id", orders).select("order_item_id"),
                    _among(sold, "product_id", products).select("order_item_id"))
    out["fct_order_items"] = replace("fct_order_items", "order_item_id", items, W.fct_order_items(
        log, orders_fact=fct_orders, dim_prod=dim_products, items_current=current(ORDER_ITEMS, items)))
    payments = touched(PAYMENTS, _among(old["fct_payments"], "order_id", orders).select("payment_id"))
    out["fct_payments"] = replace("fct_payments", "payment_id", payments, W.fct_payments(
        log, orders_fact=fct_orders, dim_cust=dim_customers, payments_current=current(PAYMENTS, payments)))
    return out


def changes_per_mart(refreshed: dict[str, Refreshed]) -> DataFrame:
    """mart, added, removed and unchanged: whole rows compared, repeated ones counted."""

    def count(name: str, mart: Refreshed) -> DataFrame:
        columns = mart.before.columns
        sides = (mart.before.withColumns({"_old": F.lit(1), "_new": F.lit(0)})
                 .unionByName(mart.after.withColumns({"_old": F.lit(0), "_new": F.lit(1)})))
        compared = sides.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")).select(
            F.greatest(F.col("_new") - F.col("_old"), F.lit(0)).alias("added"),
            F.greatest(F.col("_old") - F.col("_new"), F.lit(0)).alias("removed"),
            F.least("_old", "_new").alias("unchanged"))
        kept = mart.kept.select(F.lit(0).alias("added"), F.lit(0).alias("removed"), F.lit(1).alias("unchanged"))
        totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "unchanged")]
        return compared.unionByName(kept).agg(*totals).select(F.lit(name).alias("mart"), "added", "removed", "unchanged")

    return reduce(DataFrame.union, [count(name, mart) for name, mart in refreshed.items()])
