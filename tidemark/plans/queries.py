"""Named jobs over a folder of tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding the warehouse's input tables as Parquet
(``raw_changes``, ``change_records``, ``consumer_positions`` and the five
``*_dumps``). Every job reads only the tables and columns it needs; the topic
filters reach the raw-log scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import capture, decode, erase, lookup, sink
from tidemark.plans import checks as C
from tidemark.plans import marts as M
from tidemark.plans import build, publish, refresh, reports
from tidemark.plans import warehouse as W
from tidemark.plans.models import Models
from tidemark.plans.reconcile import reconcile, repair_records, repairs
from tidemark.plans.source_contract import check_source_contract as _source_contract
from tidemark.plans.stored_history import StoredHistory
from tidemark.session import apply_required_conf, new_work_dir
from tidemark.sources import read_positions, read_raw, read_records, read_table
from tidemark.spec import (COORDINATES, CUSTOMERS, INGEST_GROUP, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS,
                           SHOP_ENTITIES)
from tidemark.streaming.ingest import append_new
from tidemark.streaming.raw_log import ROWS_PER_FILE, RawLog

# Dump dates of the two exports of the source database.
OLD_DUMP = "2026-04-01"
NEW_DUMP = "2026-07-01"
# Log position and instant stamped on records derived from a dump.
SNAPSHOT_LSN = 0
SNAPSHOT_TS = "2026-07-01 00:00:00"
DIFF_LSN = 1


def _raw(spark: SparkSession, base: str, *specs) -> DataFrame:
    apply_required_conf(spark)
    return read_raw(spark, base, [s.topic for s in specs] if specs else None)


def _dump(spark: SparkSession, base: str, spec) -> DataFrame:
    return read_table(spark, base, {"customers": "customer_dumps", "products": "product_dumps",
                                    "orders": "order_dumps", "order_items": "order_item_dumps",
                                    "payments": "payment_dumps"}[spec.name])


# --- staging, events, current state ----------------------------------------

def stg_customers_cdc(spark, base): return W.staged(_raw(spark, base, CUSTOMERS), CUSTOMERS)
def stg_products_cdc(spark, base): return W.staged(_raw(spark, base, PRODUCTS), PRODUCTS)
def stg_orders_cdc(spark, base): return W.staged(_raw(spark, base, ORDERS), ORDERS)
def stg_order_items_cdc(spark, base): return W.staged(_raw(spark, base, ORDER_ITEMS), ORDER_ITEMS)
def stg_payments_cdc(spark, base): return W.staged(_raw(spark, base, PAYMENTS), PAYMENTS)

def int_customers_events(spark, base): return W.events(_raw(spark, base, CUSTOMERS), CUSTOMERS)
def int_products_events(spark, base): return W.events(_raw(spark, base, PRODUCTS), PRODUCTS)
def int_orders_events(spark, base): return W.events(_raw(spark, base, ORDERS), ORDERS)
def int_order_items_events(spark, base): return W.events(_raw(spark, base, ORDER_ITEMS), ORDER_ITEMS)
def int_payments_events(spark, base): return W.events(_raw(spark, base, PAYMENTS), PAYMENTS)

def int_customers_current(spark, base): return W.current(_raw(spark, base, CUSTOMERS), CUSTOMERS)
def int_products_current(spark, base): return W.current(_raw(spark, base, PRODUCTS), PRODUCTS)
def int_orders_current(spark, base): return W.current(_raw(spark, base, ORDERS), ORDERS)
def int_order_items_current(spark, base): return W.current(_raw(spark, base, ORDER_ITEMS), ORDER_ITEMS)
def int_payments_current(spark, base): return W.current(_raw(spark, base, PAYMENTS), PAYMENTS)


# --- dimensions and facts ----------------------------------------------------

def _models(spark, base, *specs) -> Models:
    return Models(_raw(spark, base, *specs))


def dim_customers(spark, base): return _models(spark, base, CUSTOMERS).dim_customers()
def dim_products(spark, base): return _models(spark, base, PRODUCTS).dim_products()
def fct_orders(spark, base): return _models(spark, base, CUSTOMERS, ORDERS).fct_orders()


def fct_order_items(spark, base):
    return _models(spark, base, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS).fct_order_items()


def fct_payments(spark, base):
    return _models(spark, base, CUSTOMERS, ORDERS, PAYMENTS).fct_payments()


# --- reports over the marts ---------------------------------------------------

def active_customer_versions(spark, base):
    return M.active_customer_versions(_models(spark, base, CUSTOMERS).dim_customers())


def active_product_versions(spark, base):
    return M.active_product_versions(_models(spark, base, PRODUCTS).dim_products())


def customer_version_changes(spark, base):
    return M.customer_version_changes(_models(spark, base, CUSTOMERS).dim_customers())


def order_customer_as_of(spark, base):
    m = _models(spark, base, CUSTOMERS, ORDERS)
    return M.order_customer_as_of(m.fct_orders(), m.dim_customers())


def order_item_product_as_of(spark, base):
    m = _models(spark, base, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    return M.order_item_product_as_of(m.fct_order_items(), m.dim_products())


def payment_customer_as_of(spark, base):
    m = _models(spark, base, CUSTOMERS, ORDERS, PAYMENTS)
    return M.payment_customer_as_of(m.fct_payments(), m.dim_customers())


def revenue_by_month_customer_as_of(spark, base):
    m = _models(spark, base, CUSTOMERS, ORDERS)
    return M.revenue_by_month_customer_as_of(m.fct_orders(), m.dim_customers())


def order_totals(spark, base):
    return M.order_totals(W.live(_raw(spark, base, ORDER_ITEMS), ORDER_ITEMS))


def paid_amounts(spark, base):
    raw = _raw(spark, base, ORDERS, PAYMENTS)
    return M.paid_amounts(W.live(raw, ORDERS), W.live(raw, PAYMENTS))


def order_child_counts(spark, base):
    raw = _raw(spark, base, ORDERS, ORDER_ITEMS, PAYMENTS)
    return M.order_child_counts(W.live(raw, ORDERS), W.live(raw, ORDER_ITEMS), W.live(raw, PAYMENTS))


def payment_method_counts(spark, base):
    return M.payment_method_counts(W.live(_raw(spark, base, PAYMENTS), PAYMENTS))


def last_payment_attempt(spark, base):
    return M.last_payment_attempt(W.live(_raw(spark, base, PAYMENTS), PAYMENTS))


def version_counts(spark, base):
    m = _models(spark, base, CUSTOMERS, PRODUCTS)
    return M.version_counts(m.dim_customers(), m.dim_products())


# --- checks ------------------------------------------------------------------

_ALL = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)


def check_row_count(spark, base): return C.check_row_count(_models(spark, base, CUSTOMERS, PRODUCTS, ORDERS))
def check_items_per_order(spark, base): return C.check_items_per_order(_models(spark, base, ORDER_ITEMS))
def check_item_values(spark, base): return C.check_item_values(_models(spark, base, ORDER_ITEMS))
def check_order_totals(spark, base): return C.check_order_totals(_models(spark, base, ORDERS, ORDER_ITEMS))
def check_payment_attempts(spark, base):
    return C.check_payment_attempts(_models(spark, base, ORDERS, ORDER_ITEMS, PAYMENTS))
def check_distinct_methods(spark, base): return C.check_distinct_methods(_models(spark, base, PAYMENTS))
def check_last_payment(spark, base): return C.check_last_payment(_models(spark, base, PAYMENTS))
def check_paid_in_full(spark, base): return C.check_paid_in_full(_models(spark, base, ORDERS, PAYMENTS))
def check_status_domains(spark, base): return C.check_status_domains(_models(spark, base, ORDERS, PAYMENTS))
def check_timestamp_order(spark, base):
    return C.check_timestamp_order(_models(spark, base, CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS))
def check_orders_per_customer(spark, base):
    return C.check_orders_per_customer(_models(spark, base, CUSTOMERS, ORDERS))
def check_order_after_customer(spark, base):
    return C.check_order_after_customer(_models(spark, base, CUSTOMERS, ORDERS))
def check_order_after_product(spark, base):
    return C.check_order_after_product(_models(spark, base, PRODUCTS, ORDERS, ORDER_ITEMS))
def check_payment_after_order(spark, base):
    return C.check_payment_after_order(_models(spark, base, ORDERS, PAYMENTS))
def check_version_start_unique(spark, base):
    return C.check_version_start_unique(_models(spark, base, CUSTOMERS, PRODUCTS))
def check_one_current(spark, base): return C.check_one_current(_models(spark, base, CUSTOMERS, PRODUCTS))
def check_current_flag(spark, base): return C.check_current_flag(_models(spark, base, CUSTOMERS, PRODUCTS))
def check_contiguous(spark, base): return C.check_contiguous(_models(spark, base, CUSTOMERS, PRODUCTS))
def check_positive_interval(spark, base):
    return C.check_positive_interval(_models(spark, base, CUSTOMERS, PRODUCTS))
def check_not_null(spark, base): return C.check_not_null(_models(spark, base, *_ALL))
def check_unique(spark, base): return C.check_unique(_models(spark, base, *_ALL))
def check_accepted_values(spark, base): return C.check_accepted_values(_models(spark, base, *_ALL))
def check_relationships(spark, base): return C.check_relationships(_models(spark, base, CUSTOMERS, ORDERS))
def check_updated_at_advances(spark, base):
    return C.check_updated_at_advances(_models(spark, base, CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS))
def check_change_sequence(spark, base): return C.check_change_sequence(_models(spark, base))


def check_source_contract(spark, base):
    apply_required_conf(spark)
    dumps = {s.name: _dump(spark, base, s) for s in SHOP_ENTITIES}
    return _source_contract(dumps)


# --- change records and the raw log -------------------------------------------

def _records(spark, base):
    apply_required_conf(spark)
    return read_records(spark, base)


def decode_keys(spark, base): return decode.decode_keys(_records(spark, base))
def decode_changes(spark, base): return decode.decode_changes(_records(spark, base))
def invalid_changes(spark, base): return decode.invalid_changes(_records(spark, base))


def append_raw(spark, base):
    """Append the records that the raw log lacks to a new part of it; return those rows."""
    records = _records(spark, base)
    window = sink.offset_window(records, "topic", "offset")
    added = append_new(decode.decode_changes(records), new_work_dir(spark, "raw-log"),
                       earlier=_raw(spark, base), window=window)
    return added.drop("ingested_at")


def ingest_outcomes(spark, base):
    records = _records(spark, base)
    window = sink.offset_window(records, "topic", "offset")
    return sink.ingest_outcomes(decode.decode_changes(records), _raw(spark, base), window)


def ingest_progress(spark, base): return sink.ingest_progress(_raw(spark, base))


def restart_backlog(spark, base):
    return sink.restart_backlog(_raw(spark, base), read_positions(spark, base), INGEST_GROUP)


def find_events(spark, base):
    return lookup.find_events(_raw(spark, base, PRODUCTS), PRODUCTS.topic, 1, "u",
                              "$.payload.after.price", "49.99")


def missing_events(spark, base):
    raw = _raw(spark, base)
    expected = None
    for spec in SHOP_ENTITIES:
        e = capture.dump_of(_dump(spark, base, spec), NEW_DUMP).select(
            F.lit(spec.topic).alias("topic"), F.col("id").cast("bigint").alias("id"))
        expected = e if expected is None else expected.unionByName(e)
    return lookup.missing_events(expected, raw)


def missing_changes(spark, base):
    """Changes between the two dumps that the raw log lacks."""
    expected, since = [], []
    for spec in SHOP_ENTITIES:
        dump = _dump(spark, base, spec)
        expected.append(capture.diff_to_changes(dump, spec, OLD_DUMP, NEW_DUMP).where(~F.col("is_tombstone"))
                        .select("topic", "id", "op"))
        since.append(capture.dump_of(dump, OLD_DUMP).agg(F.min("dump_at").alias("since"))
                     .select(F.lit(spec.topic).alias("topic"), "since"))
    return lookup.missing_changes(reduce(DataFrame.union, expected), _raw(spark, base), reduce(DataFrame.union, since))


def ingest_start_positions(spark, base):
    return sink.start_positions(_records(spark, base), read_positions(spark, base), INGEST_GROUP)


def reconcile_source_dumps(spark, base):
    """Rows on which the source dumps and the change log disagree."""
    return reduce(DataFrame.union, [
        reconcile(W.events(_raw(spark, base, spec), spec), _dump(spark, base, spec), spec) for spec in SHOP_ENTITIES])


def _record_table(spark, name: str) -> str:
    return f"{new_work_dir(spark, 'records')}/{name}"


def snapshot_to_changes(spark, base):
    """Snapshot reads of the newer dump; the wire records (one per row, offset =
    id) are written to a record table under the shared folder."""
    apply_required_conf(spark)
    out, recs = None, None
    for spec in SHOP_ENTITIES:
        s = capture.snapshot_to_changes(_dump(spark, base, spec), spec, NEW_DUMP, SNAPSHOT_LSN,
                                        SNAPSHOT_TS)
        r = capture.to_records(s, spec, snapshot=True)
        out = s if out is None else out.unionByName(s)
        recs = r if recs is None else recs.unionByName(r)
    capture.write_records(capture.with_offsets(recs, F.col("id")), _record_table(spark, "snapshot"))
    return out


def diff_to_changes(spark, base):
    """Changes between the two dumps; the wire records are written to a record
    table (offset = 2 * id, plus one for a delete's tombstone, which so follows it)."""
    apply_required_conf(spark)
    changes = reduce(DataFrame.union, [
        capture.diff_to_changes(_dump(spark, base, spec), spec, OLD_DUMP, NEW_DUMP) for spec in SHOP_ENTITIES])
    changes = refresh.saved(changes, _record_table(spark, "changes"))
    records = reduce(DataFrame.union, [
        capture.to_records(changes.where(F.col("topic") == spec.topic), spec, lsn=F.lit(DIFF_LSN).cast("bigint"),
                           ts=F.lit(NEW_DUMP).cast("timestamp")) for spec in SHOP_ENTITIES])
    offset = F.col("id") * 2 + F.col("_tomb").cast("long")
    capture.write_records(capture.with_offsets(records, offset), _record_table(spark, "diff"))
    return changes


# --- reports on orders and customers -------------------------------------------

def order_lifecycle(spark, base): return reports.order_lifecycle(W.events(_raw(spark, base, ORDERS), ORDERS))
def payment_retries(spark, base): return reports.payment_retries(W.live(_raw(spark, base, PAYMENTS), PAYMENTS))
def bought_together(spark, base): return reports.bought_together(W.live(_raw(spark, base, ORDER_ITEMS), ORDER_ITEMS))


def category_sales(spark, base):
    raw = _raw(spark, base, ORDERS, ORDER_ITEMS, PRODUCTS)
    return reports.category_sales(W.live(raw, ORDER_ITEMS), W.live(raw, ORDERS), W.current(raw, PRODUCTS))


def source_schema_history(spark, base):
    return reports.schema_history(_raw(spark, base), {s.topic: ["id", *s.attribute_names] for s in SHOP_ENTITIES})


def customer_cohorts(spark, base): return reports.customer_cohorts(W.current(_raw(spark, base, ORDERS), ORDERS))


# --- refresh of the marts ---------------------------------------------------------

def refresh_warehouse(spark, base):
    """Build the marts from the raw log, append the new change records to it, bring
    the marts up to date, and count what changed in each."""
    raw, folder = _raw(spark, base), new_work_dir(spark, "marts")
    old = refresh.build_marts(raw, f"{folder}/old")
    new = append_raw(spark, base)
    log = raw.unionByName(new, allowMissingColumns=True)
    return refresh.changes_per_mart(refresh.refresh_marts(old, log, new, f"{folder}/new"))


def extend_histories(spark, base):
    """Store the histories of customers and products, continue them with the new change records,
    and count the keys begun, continued and redone, and the versions written for them."""
    raw, folder, rows = _raw(spark, base), new_work_dir(spark, "histories"), []
    new = refresh.saved(append_raw(spark, base), f"{folder}/new")
    log = raw.unionByName(new, allowMissingColumns=True)
    for spec in (CUSTOMERS, PRODUCTS):
        history = StoredHistory(spark, f"{folder}/{spec.name}", spec).create()
        history.extend(W.events(raw, spec), W.events(raw, spec))
        found = history.extend(W.events(new, spec), W.events(log, spec))
        rows.append((f"dim_{spec.name}", found.begun, found.continued, found.redone, found.versions))
    return spark.createDataFrame(rows, "dimension string, begun bigint, continued bigint, redone bigint, versions bigint")


# --- full refresh -------------------------------------------------------------

def build_warehouse(spark, base):
    """Write every model to a new folder under the shared folder, run the suite and
    report rows and violations."""
    return build.build_warehouse(_raw(spark, base), new_work_dir(spark, "warehouse"), on_violation="report")


# --- upkeep of the raw log and the published warehouse ----------------------------

def compact_raw_log(spark, base, rows_per_file=ROWS_PER_FILE, batches=8):
    """Land the new change records in small batches, compact the log, and list its files."""
    log = RawLog(spark, new_work_dir(spark, "raw-log"))
    log.append(_raw(spark, base))
    records = _records(spark, base)
    for batch in range(batches):
        append_new(decode.decode_changes(records.where(F.pmod("offset", F.lit(batches)) == batch)), log.path)
    log.compact(rows_per_file)
    return log.files()


def erase_customers(spark, base):
    """Erase the personal data of deleted customers from the log, rebuild the marts from it,
    and return the customers' rows of the log."""
    log = RawLog(spark, new_work_dir(spark, "raw-log"))
    log.append(_raw(spark, base))
    current = W.current(log.read().where(F.col("kafka_topic") == CUSTOMERS.topic), CUSTOMERS)
    folder = new_work_dir(spark, "deleted-ids")
    current.where("is_deleted").select("customer_id").write.parquet(folder)
    gone = spark.read.schema("customer_id bigint").parquet(folder)
    rows = erase.erased(log.read().where(F.col("kafka_topic") == CUSTOMERS.topic), gone)
    log.replace_topic(CUSTOMERS.topic, rows.drop("erased"))
    refresh.build_marts(log.read(), new_work_dir(spark, "marts"))
    after = log.read().where(F.col("kafka_topic") == CUSTOMERS.topic).withColumn("customer_id", lookup.record_id())
    return after.join(gone.toDF("_gone"), F.col("customer_id") == F.col("_gone"), "left").select(
        *COORDINATES, "customer_id", "event_payload", F.col("_gone").isNotNull().alias("erased"))


def backfill_from_dump(spark, base):
    """Append the changes that make the log agree with the newer dump, confirm that it
    does, rebuild the marts, and return the changes."""
    log, folder = RawLog(spark, new_work_dir(spark, "raw-log")), new_work_dir(spark, "repairs")
    log.append(_raw(spark, base))
    found = []
    for spec in SHOP_ENTITIES:
        changes = repairs(W.events(log.read(), spec), _dump(spark, base, spec), spec, NEW_DUMP)
        found.append(refresh.saved(changes, f"{folder}/{spec.name}"))
    for spec, changes in zip(SHOP_ENTITIES, found):
        append_new(decode.decode_changes(repair_records(changes, log.read(), spec)), log.path)
    for spec in SHOP_ENTITIES:
        left = reconcile(W.events(log.read(), spec), capture.dump_of(_dump(spark, base, spec), NEW_DUMP), spec)
        if not left.isEmpty():
            raise RuntimeError(f"the log still differs from the dump of {spec.name}")
    refresh.build_marts(log.read(), new_work_dir(spark, "marts"))
    return reduce(DataFrame.union, found)


def publish_warehouse(spark, base):
    """Build and publish the warehouse after every delivery, then with the whole log."""
    deliveries, root = read_table(spark, base, "staged_records"), new_work_dir(spark, "published")
    log = RawLog(spark, f"{root}/raw-log").create()
    stages = [r[0] for r in deliveries.select("stage").distinct().orderBy("stage").collect()]     # one a delivery
    rows = []
    for build_number, stage in enumerate([*stages, None]):
        if stage is None:
            log.append(_raw(spark, base).join(log.read().select(*COORDINATES), COORDINATES, "left_anti"))
        else:
            append_new(decode.decode_changes(deliveries.where(F.col("stage") == stage)), log.path)
        failed = publish.publish(log.read(), root, build_number)
        live = publish.live_build(spark, root)
        orders = None if live is None else spark.table("marts.fct_orders").count()
        rows.append((build_number, failed, live, orders))
    return spark.createDataFrame(rows, "build int, failed array<string>, live_build int, live_orders bigint")


# --- monitoring -----------------------------------------------------------------

def changes_per_topic_day(spark, base):
    from tidemark.plans.monitoring import changes_per_topic_day as per_day
    return per_day(_raw(spark, base))


def capture_lag(spark, base):
    from tidemark.plans.monitoring import capture_lag as lag
    return lag(_raw(spark, base))
