"""The versioned raw log: compaction, replacement of a topic, erasure and repair.

All rows are made up for these tests."""

from __future__ import annotations

import json
import os

import pytest

from tests.rows import spark_rows
from tests.test_history import row, ts
from tests.test_marts import Log, shop
from tidemark.operators.erase import erased, without_fields
from tidemark.operators.sequence import with_row_numbers
from tidemark.plans import queries as q
from tidemark.plans import refresh
from tidemark.plans import warehouse as W
from tidemark.plans.reconcile import reconcile, repair_records, repairs
from tidemark.spec import CUSTOMERS, RAW_SCHEMA
from tidemark.operators.decode import decode_changes
from tidemark.streaming.ingest import append_new
from tidemark.streaming.raw_log import RawLog

TOPIC = "shopdb.public.products"


def some(spark, offsets, topic="products", partition=0):
    rows = [row("c", o, o, o, 1, None, {"id": o}, o, topic) for o in offsets]
    return spark.createDataFrame([(r[0], partition, *r[2:]) for r in rows], RAW_SCHEMA)


def parquet_files(path):
    return [f for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")]


def test_compaction_keeps_rows_and_orders_files(spark, tmp_path):
    log = RawLog(spark, str(tmp_path / "log")).create()
    assert log.read().count() == 0
    offsets = [*range(0, 25), *range(30, 44), 100, 1000]
    for start in range(8):
        log.append(some(spark, offsets[start::8]))
    log.append(some(spark, range(10), partition=1))
    log.append(some(spark, range(3), "orders"))
    reader = RawLog(spark, log.path).read()
    before = sorted(spark_rows(reader), key=str)
    log.compact(rows_per_file=10)
    assert sorted(spark_rows(log.read()), key=str) == before
    ordered = sorted(offsets)
    expected = [(TOPIC, 0, c[0], c[-1], len(c), c[-1] - c[0] + 1 - len(c)) for c in
                (ordered[i:i + 10] for i in range(0, len(ordered), 10))]
    expected += [(TOPIC, 1, 0, 9, 10, 0), ("shopdb.public.orders", 0, 0, 2, 3, 0)]
    assert sorted(spark_rows(log.files())) == sorted(expected)
    # Compacting again writes nothing, and the ingest goes on and skips what is stored.
    assert len(parquet_files(log.path)) == len(expected)
    version = log.parts()
    assert log.compact(rows_per_file=10) == [] and log.parts() == version
    append_new(some(spark, [1, 42, 2000]).drop("ingested_at"), log.path)
    assert log.read().count() == len(before) + 1


def test_files_of_another_writer_stay(spark, tmp_path):
    path = str(tmp_path / "log")
    RawLog(spark, path).create().append(some(spark, range(5)))
    later = RawLog(spark, path)
    left = later.compact(10)
    assert len(left) == 1 and os.path.exists(left[0].removeprefix("file:")) and later.read().count() == 5


def test_row_numbers(spark):
    rows = [(k, v) for k, n in ((None, 40), ("a", 700), ("b", 3), ("c", 90)) for v in range(n)]
    found = with_row_numbers(spark.createDataFrame(rows, "k string, v int"), ["k"], ["v"]).collect()
    assert len(found) == len(rows) and all(r.row_number == r.v + 1 for r in found)


def test_fields_are_erased_in_both_images_only(spark):
    envelope = {"schema": {"fields": [{"field": "email"}]}, "payload": {
        "before": None, "after": {"id": 1, "email": "a@x", "note": {"email": "kept"}, "n": 12345678901234567890},
        "source": {"email": "kept"}, "op": "c", "first_name": "kept"}}
    df = spark.createDataFrame([(json.dumps(envelope),)], "e string")
    found = json.loads(df.select(without_fields(df["e"], ["email", "first_name"])).first()[0])
    envelope["payload"]["after"]["email"] = None
    assert found == envelope


def test_erasure(spark, tmp_path):
    log = RawLog(spark, str(tmp_path / "log")).create()
    tombstone = row(None, 99, None, None, 1, pid=2, topic="customers")
    log.append(spark.createDataFrame([*shop().rows, tombstone], RAW_SCHEMA))
    mine = log.read().where(f"kafka_topic = '{CUSTOMERS.topic}'")
    before = {r.kafka_offset: r.event_payload for r in mine.collect()}
    gone = W.current(mine, CUSTOMERS).where("is_deleted").select("customer_id")
    rows = erased(mine, gone)
    flags = {r.kafka_offset: r.erased for r in rows.collect()}
    log.replace_topic(CUSTOMERS.topic, rows.drop("erased"))
    after = {r.kafka_offset: r.event_payload for r in log.read().where(f"kafka_topic = '{CUSTOMERS.topic}'").collect()}
    assert flags == {1: False, 2: True, 7: False, 11: True, 99: True}
    assert all(after[o] == before[o] for o, hit in flags.items() if not hit) and after[99] is None
    assert not any("Bob" in (text or "") or "b@x.org" in (text or "") for text in after.values())
    assert log.read().count() == len(shop().rows) + 1
    text = b"".join(open(os.path.join(folder, f), "rb").read() for folder, _, names in os.walk(log.path) for f in names)
    assert b"b@x.org" not in text


def test_repairs_make_log_and_dump_agree(spark, tmp_path):
    log = RawLog(spark, str(tmp_path / "log")).create()
    log.append(spark.createDataFrame(shop().rows, RAW_SCHEMA))
    stamp = (ts(0), ts(50), ts(60))                 # created, updated, dumped
    dump = spark.createDataFrame([(1, "a@x.org", "Anne", "Lee", *stamp), (3, "c@x.org", "Cid", "Fox", *stamp)],
                                 "id long, email string, first_name string, last_name string, created_at timestamp, "
                                 "updated_at timestamp, dump_at timestamp")
    day = str(ts(60).date())
    events = lambda: W.events(log.read(), CUSTOMERS)
    changes = refresh.saved(repairs(events(), dump, CUSTOMERS, day), str(tmp_path / "repairs"))
    assert {(r.id, r.op, r.before is None, json.loads(r.after)["first_name"], r.source_lsn) for r in changes.collect()} == {
        (1, "u", False, "Anne", 11), (3, "c", True, "Cid", 11)}
    append_new(decode_changes(repair_records(changes, log.read(), CUSTOMERS)), log.path)
    assert reconcile(events(), dump, CUSTOMERS).count() == 0
    assert repairs(events(), dump, CUSTOMERS, day).count() == 0
    # A change after the dump has a greater log position and wins.
    later = Log()
    later.rows = shop().rows
    later.add("customers", 61, "u", 0, email="a@x.org", first_name="Annika", last_name="Lee")
    append_new(spark.createDataFrame(later.rows[-1:], RAW_SCHEMA).drop("ingested_at"), log.path)
    assert W.current(log.read(), CUSTOMERS).where("customer_id = 1").first()["first_name"] == "Annika"


@pytest.mark.parametrize("name", ["compact_raw_log", "erase_customers", "backfill_from_dump"])
def test_upkeep_on_odd_tables(spark, odd_dir, name):
    assert getattr(q, name)(spark, odd_dir).count() > 0
