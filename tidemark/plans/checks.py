"""The warehouse's check suite. Every check returns its violating rows; empty passes.

Business reconciliation runs on live current state (current and not deleted).
Declared column tests and history checks run on the models. Bounds that describe
the source's seed (row counts, items and payments per order, orders per
customer) are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality as Q
from tidemark.operators.calendar import DEFAULT_END, DEFAULT_START, dim_date
from tidemark.operators.history import LOG_ORDER
from tidemark.operators.sequence import PREV, with_neighbors
from tidemark.plans import marts
from tidemark.plans.models import Models
from tidemark.session import new_work_dir
from tidemark.spec import (CUSTOMERS, OPS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PAYMENT_STATUSES,
                           PAYMENTS, PRODUCTS, SHOP_ENTITIES)


@dataclass(frozen=True)
class SeedBounds:
    """Expected sizes of the source (defaults: the shop's seed)."""

    customers: int = 100
    products: int = 50
    orders: int = 550
    items_per_order: tuple[int, int] = (1, 10)
    payments_per_order: tuple[int, int] = (1, 3)
    orders_per_customer: tuple[int, int] = (1, 10)


SEED = SeedBounds()
STATUSES = {ORDERS: ORDER_STATUSES, PAYMENTS: PAYMENT_STATUSES}
STAMPED = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)          # entities with created_at and updated_at


# --- reconciliation on live current state ----------------------------------

def check_row_count(m: Models, bounds: SeedBounds = SEED) -> DataFrame:
    parts = []
    for spec, expected in ((CUSTOMERS, bounds.customers), (PRODUCTS, bounds.products),
                           (ORDERS, bounds.orders)):
        parts.append(m.live(spec).agg(F.count(F.lit(1)).alias("actual"))
                     .select(F.lit(spec.name).alias("entity"),
                             F.lit(expected).cast("bigint").alias("expected"), "actual"))
    return Q.union_all(parts).where(F.col("expected") != F.col("actual"))


def _range_violation(count_col: str, lo: int, hi: int):
    return (F.col(count_col) < F.lit(lo)) | (F.col(count_col) > F.lit(hi))


def check_items_per_order(m: Models, bounds: SeedBounds = SEED) -> DataFrame:
    lo, hi = bounds.items_per_order
    counts = m.live(ORDER_ITEMS).groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    return counts.where(_range_violation("items", lo, hi))


def _bad_item_values() -> Column:
    return (F.col("quantity") <= 0) | (F.col("unit_price") < 0)


def check_item_values(m: Models) -> DataFrame:
    items = m.live(ORDER_ITEMS)
    return items.where(_bad_item_values()).select("order_item_id", "order_id", "quantity", "unit_price")


def check_order_totals(m: Models) -> DataFrame:
    totals = marts.order_totals(m.live(ORDER_ITEMS))
    orders = m.live(ORDERS).select("order_id", "total_amount")
    j = orders.join(totals, "order_id", "inner")
    return j.where(F.col("total_amount") != F.col("items_total")) \
        .select("order_id", "total_amount", "items_total")


def check_payment_attempts(m: Models, bounds: SeedBounds = SEED) -> DataFrame:
    lo, hi = bounds.payments_per_order
    counts = marts.order_child_counts(m.live(ORDERS), m.live(ORDER_ITEMS),
                                      m.live(PAYMENTS))
    return counts.select("order_id", F.col("payment_count").alias("attempts")) \
        .where(_range_violation("attempts", lo, hi))


def check_distinct_methods(m: Models) -> DataFrame:
    counts = marts.payment_method_counts(m.live(PAYMENTS))
    return counts.where(F.col("attempts") != F.col("methods"))


def check_last_payment(m: Models) -> DataFrame:
    last = marts.last_payment_attempt(m.live(PAYMENTS))
    return last.where(F.col("status") != F.lit("successful")) \
        .select("order_id", "payment_id", "status")


def check_paid_in_full(m: Models) -> DataFrame:
    paid = marts.paid_amounts(m.live(ORDERS), m.live(PAYMENTS), keep=("total_amount",))
    return paid.where(F.col("paid_amount") != F.col("total_amount")) \
        .select("order_id", "total_amount", "paid_amount")


def check_status_domains(m: Models) -> DataFrame:
    return Q.union_all(
        m.live(spec).where(Q.is_unexpected("status", allowed))
        .select(F.lit(spec.name).alias("entity"), F.col(spec.key).alias("id"), "status")
        for spec, allowed in STATUSES.items())


def _updated_too_early() -> Column:
    return F.col("updated_at") < F.col("created_at")


def check_timestamp_order(m: Models) -> DataFrame:
    parts = []
    for spec in STAMPED:
        parts.append(m.live(spec).where(_updated_too_early()).select(
            F.lit(spec.name).alias("entity"), F.col(spec.key).alias("id"), "created_at",
            "updated_at"))
    return Q.union_all(parts)


def check_orders_per_customer(m: Models, bounds: SeedBounds = SEED) -> DataFrame:
    lo, hi = bounds.orders_per_customer
    per = m.live(ORDERS).groupBy(F.col("customer_id").alias("_c")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    cust = m.live(CUSTOMERS).select("customer_id")
    j = cust.join(per, cust["customer_id"] == per["_c"], "left")
    out = j.select("customer_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"))
    return out.where(_range_violation("orders", lo, hi))


def check_order_after_customer(m: Models) -> DataFrame:
    o = m.live(ORDERS).select("order_id", "customer_id",
                                   F.col("created_at").alias("order_created_at"))
    c = m.live(CUSTOMERS).select(F.col("customer_id").alias("_c"),
                                      F.col("created_at").alias("customer_created_at"))
    j = o.join(c, o["customer_id"] == c["_c"], "inner")
    return j.where(F.col("order_created_at") < F.col("customer_created_at")) \
        .select("order_id", "customer_id", "order_created_at", "customer_created_at")


def check_order_after_product(m: Models) -> DataFrame:
    i = m.live(ORDER_ITEMS).select("order_item_id", "order_id", "product_id")
    o = m.live(ORDERS).select(F.col("order_id").alias("_o"),
                                   F.col("created_at").alias("order_created_at"))
    p = m.live(PRODUCTS).select(F.col("product_id").alias("_p"),
                                     F.col("created_at").alias("product_created_at"))
    j = i.join(o, i["order_id"] == o["_o"], "inner").join(p, i["product_id"] == p["_p"], "inner")
    return j.where(F.col("order_created_at") < F.col("product_created_at")) \
        .select("order_item_id", "order_id", "product_id", "order_created_at", "product_created_at")


def check_payment_after_order(m: Models) -> DataFrame:
    p = m.live(PAYMENTS).select("payment_id", "order_id",
                                     F.col("created_at").alias("payment_created_at"))
    o = m.live(ORDERS).select(F.col("order_id").alias("_o"),
                                   F.col("created_at").alias("order_created_at"))
    j = p.join(o, p["order_id"] == o["_o"], "inner")
    return j.where(F.col("payment_created_at") < F.col("order_created_at")) \
        .select("payment_id", "order_id", "payment_created_at", "order_created_at")


# --- history checks over both dimensions -----------------------------------

def _dims(m: Models):
    return ((m.dim_customers(), "customers", "customer_id", "customer_sk"),
            (m.dim_products(), "products", "product_id", "product_sk"))


def _with_entity(df: DataFrame, entity: str) -> DataFrame:
    return df.select(F.lit(entity).alias("entity"), *df.columns)


def check_version_start_unique(m: Models) -> DataFrame:
    return Q.union_all(_with_entity(Q.version_start_repeats(d, k), e) for d, e, k, _ in _dims(m))


def check_one_current(m: Models) -> DataFrame:
    return Q.union_all(_with_entity(Q.not_one_current(d, k), e) for d, e, k, _ in _dims(m))


def check_current_flag(m: Models) -> DataFrame:
    return Q.union_all(_with_entity(Q.current_flag_mismatch(d, k, sk), e)
                       for d, e, k, sk in _dims(m))


def check_contiguous(m: Models) -> DataFrame:
    return Q.union_all(_with_entity(Q.not_contiguous(d, k, sk), e) for d, e, k, sk in _dims(m))


def check_positive_interval(m: Models) -> DataFrame:
    return Q.union_all(_with_entity(Q.non_positive_interval(d, k, sk), e)
                       for d, e, k, sk in _dims(m))


# --- declared column tests over the models ---------------------------------

def _columns(entity_columns: dict[str, list[str]], others: dict[str, list[str]]) -> dict[str, list[str]]:
    """Model to tested columns; ``key`` stands for the entity's own id column."""
    per_entity = {pattern.format(s.name): [s.key if c == "key" else c for c in columns]
                  for s in SHOP_ENTITIES for pattern, columns in entity_columns.items()}
    return {**per_entity, **others}


NOT_NULL = _columns(
    {"stg_{}_cdc": ["key", "is_tombstone", "kafka_topic", "kafka_partition", "kafka_offset"],
     "int_{}_events": ["key", "op", "source_lsn", "source_tx_id", "source_ts"],
     "int_{}_current": ["key"]},
    {"dim_customers": ["customer_sk", "customer_id", "valid_from", "is_current"],
     "dim_products": ["product_sk", "product_id", "valid_from", "is_current"],
     "dim_date": ["date_sk", "date", "year", "month", "day_of_week", "is_weekend"],
     "fct_orders": ["order_id", "customer_id", "customer_sk", "order_date_sk"],
     "fct_order_items": ["order_item_id", "customer_sk", "product_sk", "order_date_sk"],
     "fct_payments": ["payment_id", "customer_id", "customer_sk", "payment_date_sk"]})

UNIQUE = _columns(
    {"int_{}_current": ["key"]},
    {"dim_customers": ["customer_sk"], "dim_products": ["product_sk"], "dim_date": ["date_sk", "date"],
     "fct_orders": ["order_id"], "fct_order_items": ["order_item_id"], "fct_payments": ["payment_id"]})

ACCEPTED = {**{pattern.format(s.name): {"op": OPS} for s in SHOP_ENTITIES for pattern in ("stg_{}_cdc", "int_{}_events")},
            "dim_date": {"month": range(1, 13), "day_of_week": range(1, 8)}}


def _log_null_counts(m: Models) -> DataFrame:
    """The null counts of all staging, event and current models, from one scan of the log.

    The models only pass these columns on, without tombstones from the events on, and ids
    that are NULL form one current row."""
    names = {"key": F.get_json_object("event_key", "$.id").cast("bigint"), **{
        c: F.col(c) for columns in NOT_NULL.values() for c in columns if c in m.raw.columns}}
    event = ~F.col("is_tombstone")
    counts = m.raw.groupBy("kafka_topic").agg(
        *[F.count_if(c.isNull()).alias(f"stg.{n}") for n, c in names.items()],
        *[F.count_if(event & c.isNull()).alias(f"int.{n}") for n, c in names.items()])
    found = []
    for s in SHOP_ENTITIES:
        count = lambda layer, c: F.col(f"`{layer}.{'key' if c == s.key else c}`")
        for layer, model in (("stg", f"stg_{s.name}_cdc"), ("int", f"int_{s.name}_events"), ("int", f"int_{s.name}_current")):
            for c in NOT_NULL[model]:
                nulls = F.least(count(layer, c), F.lit(1)) if model.endswith("_current") else count(layer, c)
                found.append(F.when(F.col("kafka_topic") == s.topic, F.struct(
                    F.lit(model).alias("model"), F.lit(c).alias("column"), nulls.cast("bigint").alias("nulls"))))
    return counts.select(F.inline(F.array_compact(F.array(*found)))).where("nulls > 0")


def check_not_null(m: Models) -> DataFrame:
    return Q.union_all([_log_null_counts(m), *(Q.null_counts(m.model(name), name, columns)
                                               for name, columns in NOT_NULL.items() if not name.startswith(("stg_", "int_")))])


def check_unique(m: Models) -> DataFrame:
    return Q.union_all(Q.repeated_values(m.model(name), name, c) for name, columns in UNIQUE.items() for c in columns)


def check_accepted_values(m: Models) -> DataFrame:
    return Q.union_all(Q.unexpected_values(m.model(name), name, c, values)
                       for name, columns in ACCEPTED.items() for c, values in columns.items())


def row_rules() -> dict[str, dict[str, dict[str, Column]]]:
    """Check to model to rule to the condition of a violating row, for every check that
    looks at one row at a time. These can be counted while a model is written."""
    live = ~F.col("is_deleted")
    dims = ("dim_customers", "dim_products")
    current = {s: f"int_{s.name}_current" for s in SHOP_ENTITIES}
    return {
        "check_not_null": {m: {c: F.col(c).isNull() for c in columns} for m, columns in NOT_NULL.items()},
        "check_accepted_values": {m: {c: Q.is_unexpected(c, v) for c, v in columns.items()} for m, columns in ACCEPTED.items()},
        "check_current_flag": {m: {"flag": Q.is_flag_mismatch()} for m in dims},
        "check_positive_interval": {m: {"interval": Q.is_non_positive()} for m in dims},
        "check_item_values": {current[ORDER_ITEMS]: {"values": live & _bad_item_values()}},
        "check_status_domains": {current[s]: {"status": live & Q.is_unexpected("status", v)} for s, v in STATUSES.items()},
        "check_timestamp_order": {current[s]: {"order": live & _updated_too_early()} for s in STAMPED},
    }


def check_relationships(m: Models) -> DataFrame:
    cal = m.dim_date()
    dc = m.dim_customers()
    fo = m.fct_orders()
    a = Q.missing_parents(fo, "customer_sk", dc, "customer_sk") \
        .select(F.lit("customer_sk").alias("test"), "value", F.col("rows").alias("orders"))
    b = Q.missing_parents(fo, "order_date_sk", cal, "date_sk") \
        .select(F.lit("order_date_sk").alias("test"), "value", F.col("rows").alias("orders"))
    return a.unionByName(b)


# --- audits of the change log and the source dumps --------------------------

def check_updated_at_advances(m: Models) -> DataFrame:
    """Updates must raise ``updated_at``, except repeated changes of a row within
    one transaction (previous row of the key has the same non-null transaction)."""
    image = "struct<updated_at: string>"
    changes = (m.raw.where(F.col("kafka_topic").isin([s.topic for s in STAMPED]) & ~F.col("is_tombstone"))
               .select("kafka_topic", F.get_json_object("event_key", "$.id").cast("bigint").alias("id"), "op", "source_tx_id", *LOG_ORDER,
                       F.from_json("event_payload", f"payload struct<before: {image}, after: {image}>").alias("_e"))
               .withColumn("before_updated_at", F.col("_e.payload.before.updated_at").cast("timestamp"))
               .withColumn("after_updated_at", F.col("_e.payload.after.updated_at").cast("timestamp")).drop("_e"))
    s = with_neighbors(changes, ["kafka_topic", "id"], LOG_ORDER, ["source_tx_id"], prev=True)
    exempt = F.coalesce(F.col(f"{PREV}.source_tx_id") == F.col("source_tx_id"), F.lit(False))
    bad = (F.col("op") == F.lit("u")) & ~exempt & (F.col("after_updated_at") <= F.col("before_updated_at"))
    return s.where(bad).select(F.element_at(F.split("kafka_topic", "[.]"), -1).alias("entity"), "id", "kafka_topic",
                               "kafka_partition", "kafka_offset", "before_updated_at", "after_updated_at")


def check_change_sequence(m: Models) -> DataFrame:
    """Operation order per key (topic and id from the record key).

    * ``snapshot_flag``: ``r`` not flagged as a snapshot, or ``c``/``u``/``d`` not
      flagged ``"false"``.
    * ``orphan_tombstone``: a tombstone whose previous record of the key in the
      same topic and partition (by offset) is missing or not a delete.
    * ``no_create``: ``u`` or ``d`` with no earlier ``c`` or ``r`` of the key by log
      position. The first create's position per key is an aggregate (combined
      map side), so no window has to hold a hot key.
    """
    base = m.raw.select(
        "kafka_topic", "kafka_partition", "kafka_offset", "op", "is_tombstone", "source_lsn",
        F.get_json_object("event_key", "$.id").cast("bigint").alias("id"),
        F.get_json_object("event_payload", "$.payload.source.snapshot").alias("_snap"))
    path = new_work_dir(m.spark, "change-sequence")              # few narrow columns, read several times
    base.write.parquet(path)
    base = m.spark.read.schema(base.schema).parquet(path)
    op = F.col("op")
    snap = F.col("_snap")
    snap_bad = ((op == "r") & (snap.isNull() | (snap == "false"))) | \
        (op.isin("c", "u", "d") & (snap.isNull() | (snap != "false")))
    snapshot_flag = base.where(~F.col("is_tombstone") & F.coalesce(snap_bad, F.lit(False))) \
        .withColumn("rule", F.lit("snapshot_flag"))

    keys = ["kafka_topic", "kafka_partition", "id"]
    seq = with_neighbors(base.select(*keys, "kafka_offset", "op", "is_tombstone", "source_lsn"),
                         keys, ["kafka_offset"], ["op"], prev=True)
    orphan = seq.where(F.col("is_tombstone") &
                       ~F.coalesce(F.col(f"{PREV}.op") == F.lit("d"), F.lit(False))) \
        .withColumn("rule", F.lit("orphan_tombstone"))

    pos = F.struct(F.col("source_lsn").isNull().alias("n"), F.col("source_lsn").alias("l"),
                   F.col("kafka_offset").alias("o"))
    first_create = (base.where(~F.col("is_tombstone") & op.isin("c", "r"))
                    .groupBy(F.col("kafka_topic").alias("_t"), F.col("id").alias("_id"))
                    .agg(F.min(pos).alias("_first")))
    changes = base.where(~F.col("is_tombstone") & op.isin("u", "d")).withColumn("_pos", pos)
    j = changes.join(first_create, (changes["kafka_topic"] == first_create["_t"]) &
                     changes["id"].eqNullSafe(first_create["_id"]), "left")
    no_create = j.where(F.col("_first").isNull() | (F.col("_first") >= F.col("_pos"))) \
        .withColumn("rule", F.lit("no_create"))

    cols = ["kafka_topic", "kafka_partition", "kafka_offset", "id", "op", "rule"]
    return snapshot_flag.select(*cols).unionByName(orphan.select(*cols)) \
        .unionByName(no_create.select(*cols))


def calendar_check(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Gaps in the generated calendar (always empty for a correct generator)."""
    return Q.calendar_gaps(dim_date(spark, start, end))

