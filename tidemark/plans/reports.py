"""Reports on orders, customers, sales and payments, and on the fields that the source sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.history import LOG_ORDER
from tidemark.operators.sequence import NEXT, PREV, Segments, with_neighbors

HOUR = 3_600_000_000      # microseconds


def medians(rows: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """Exact median of the whole numbers in ``value`` per ``key``: key, median.

    Counts in steps of ``width`` show which steps hold the middle values, and only the
    rows of those are then counted value by value, so no group has to fit in memory."""
    binned = rows.where(F.col(value).isNotNull()).withColumn("_bin", F.floor(F.col(value) / width))
    group = Window.partitionBy(key)
    running = lambda by: F.sum("_n").over(group.orderBy(by))
    counts = (binned.groupBy(key, "_bin").agg(F.count("*").alias("_n"))
              .withColumn("_upto", running("_bin")).withColumn("_all", F.sum("_n").over(group))
              .withColumn("_low", F.floor((F.col("_all") + 1) / 2)).withColumn("_high", F.floor(F.col("_all") / 2) + 1)
              .withColumn("_before", F.col("_upto") - F.col("_n"))
              .where("_before < _high and _upto >= _low"))
    middle = counts.select(F.col(key).alias("_key"), F.col("_bin").alias("_at"), "_low", "_high",
                           F.min("_before").over(group).alias("_start"))
    values = (binned.join(middle, (F.col(key) == F.col("_key")) & (F.col("_bin") == F.col("_at")))
              .groupBy(key, value, "_low", "_high", "_start").agg(F.count("*").alias("_n"))
              .withColumn("_upto", F.col("_start") + running(value)))
    first = lambda rank: F.min(F.when(F.col("_upto") >= F.col(rank), F.col(value)))
    return values.groupBy(key).agg(((first("_low") + first("_high")) / 2).alias("median"))


def order_lifecycle(events: DataFrame) -> DataFrame:
    """How long orders stay in each state and which one follows.

    ``events`` are the orders' row images. A deleted order is in state ``deleted``, and
    the last step of an order leads to ``open``, without a duration."""
    rows = events.where("order_id is not null").select(
        "order_id", F.when(F.col("is_deleted"), "deleted").otherwise(F.col("status")).alias("state"),
        "source_ts", *LOG_ORDER)
    segments = Segments(["order_id"], LOG_ORDER)
    steps = (segments.neighbors(segments.tag(rows), ["state"])
             .where(F.col(PREV).isNull() | ~F.col("state").eqNullSafe(F.col(f"{PREV}.state"))).drop(PREV))
    after = F.col(NEXT)
    timed = (segments.neighbors(steps, ["state", "source_ts"], prev=False, next_=True)
             .select(F.struct("state", F.when(after.isNull(), "open").otherwise(after["state"]).alias("next_state"),
                              after.isNull().alias("last")).alias("turn"),
                     (F.unix_micros(after["source_ts"]) - F.unix_micros("source_ts")).alias("lasted")))
    found = timed.groupBy("turn").agg(F.count("*").alias("steps"), F.max("lasted").alias("longest"))
    middle = medians(timed, "turn", "lasted", HOUR).withColumnRenamed("turn", "_turn")
    return (found.join(middle, F.col("turn") == F.col("_turn"), "left")
            .select("turn.state", "turn.next_state", "steps", (F.col("median") / HOUR).alias("median_hours"),
                    (F.col("longest") / HOUR).alias("longest_hours")))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again, by months since then.

    ``orders`` is the orders' latest state; deleted ones and those without customer or
    creation time don't count."""
    monthly = (orders.where(~F.col("is_deleted") & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("customer_id", F.trunc("created_at", "month").alias("month"))
               .agg(F.count("*").alias("orders"), F.sum(F.coalesce("total_amount", F.lit(0))).alias("revenue")))
    of_customer = Window.partitionBy("customer_id")                    # one row a month
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (monthly.withColumn("cohort_month", F.min("month").over(of_customer))
               .groupBy("cohort_month", later.cast("int").alias("months_later"))
               .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"),
                    F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("customers") / everyone)


# --- sales -------------------------------------------------------------------------

def category_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, orders and buyers per product category and month of the order, with
    subtotals of both and the total, from live items and orders and all products.

    Lines are first added up per order, so few rows go through the four levels."""
    lines = items.join(orders.select("order_id", "customer_id", "created_at"), "order_id").join(
        products.select(F.col("product_id").alias("_product"), "category"), F.col("product_id") == F.col("_product"), "left")
    revenue = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)).cast("decimal(23,2)")
    per_order = lines.groupBy("order_id", "customer_id", F.trunc("created_at", "month").alias("month"), "category").agg(
        F.sum(revenue).alias("revenue"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    levels = per_order.groupingSets([["month", "category"], ["category"], ["month"], []], "month", "category").agg(
        F.grouping_id("month", "category").alias("_level"), F.sum("revenue").cast("decimal(33,2)").alias("revenue"),
        F.sum("units").alias("units"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    level = F.element_at(F.array(*map(F.lit, ("category_month", "month", "category", "total"))), (F.col("_level") + 1).cast("int"))
    return levels.select(level.alias("level"), "month", "category", "revenue", "units", "orders", "customers")


def bought_together(items: DataFrame, most: int = 5) -> DataFrame:
    """For every product the ``most`` others that share the most orders with it.

    ``items`` are live order items. Ties go to the smaller id."""
    lines = items.select("order_id", "product_id").dropna().distinct()
    per_product = lines.groupBy("product_id").agg(F.count("*").alias("_orders"))
    every = lines.agg(F.count_distinct("order_id").alias("_every"))                    # a single row
    other = lines.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (lines.join(other, "order_id").where("product_id <> companion_id")
             .groupBy("product_id", "companion_id").agg(F.count("*").alias("orders_together")))
    first = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")      # a row a companion
    best = pairs.withColumn("position", F.row_number().over(first)).where(F.col("position") <= most)
    share = F.col("orders_together") / F.col("_orders")
    return (best.join(per_product, "product_id")
            .join(per_product.toDF("companion_id", "_theirs"), "companion_id").join(F.broadcast(every))
            .select("product_id", "position", "companion_id", "orders_together", share.alias("share"),
                    (share / (F.col("_theirs") / F.col("_every"))).alias("lift")))


def payment_retries(payments: DataFrame) -> DataFrame:
    """What follows a failed payment: the next method, its outcome, and the median time until then.

    ``payments`` are live payments. Attempts of an order follow each other by time."""
    attempts = payments.select("payment_id", "order_id", "payment_method", "status", "created_at").dropna(
        subset=["order_id", "created_at"])
    followed = with_neighbors(attempts, ["order_id"], ["created_at", "payment_id"],
                              ["payment_method", "status", "created_at"], prev=False, next_=True)
    nxt = F.col(NEXT)
    gap = F.unix_micros(nxt["created_at"]) - F.unix_micros("created_at")
    failed = followed.where("status = 'failed'").select(
        F.struct(F.col("payment_method").alias("method"), nxt["payment_method"].alias("next_method"),
                 F.when(nxt.isNull(), "none").otherwise(nxt["status"]).alias("outcome")).alias("kind"), gap.alias("gap"))
    counts = failed.groupBy("kind").agg(F.count("*").alias("attempts"))
    middle = medians(failed, "kind", "gap", 60_000_000).toDF("_kind", "_median")
    return (counts.join(middle, F.col("kind") == F.col("_kind"), "left")
            .select("kind.*", "attempts", (F.col("_median") / 60_000_000).alias("median_minutes")))


# --- schema of the source --------------------------------------------------------------

JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def schema_history(log: DataFrame, modelled: dict[str, list[str]]) -> DataFrame:
    """Which fields the row images of each topic hold, of which JSON type, and since when.

    ``modelled`` names the fields of each topic that the warehouse reads."""
    value = F.col("value")
    kind = F.schema_of_variant(value)
    json_type = (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
                 .otherwise(F.coalesce(F.element_at(F.create_map(*[F.lit(x) for p in JSON_TYPES.items() for x in p]), kind),
                                       F.lit("number"))))
    image = lambda side: F.try_variant_get("envelope", f"$.payload.{side}", "map<string, variant>")
    images = (log.where(~F.col("is_tombstone"))
              .select("kafka_topic", "source_ts", F.inline(F.array(F.struct(F.try_parse_json("event_payload").alias("envelope")))))
              .select("kafka_topic", "source_ts", F.explode(F.array(image("before"), image("after"))).alias("image")))
    read = F.lit(False)
    for topic, fields in modelled.items():
        read = read | ((F.col("kafka_topic") == topic) & F.col("field").isin(fields))
    return (images.select("kafka_topic", "source_ts", F.explode("image").alias("field", "value"))
            .groupBy("kafka_topic", "field", json_type.alias("type"))
            .agg(F.count("*").alias("images"), F.min("source_ts").alias("first_seen"), F.max("source_ts").alias("last_seen"))
            .withColumn("modelled", read))
