"""Capture from dumps: snapshot records decode back to the dump; diffs replay to the new dump."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators import capture
from tidemark.operators.decode import decode_changes
from tidemark.operators.latest import latest_state
from tidemark.operators.staging import canonical_events, stage
from tidemark.plans import queries
from tidemark.sources import read_table
from tidemark.spec import PRODUCTS, SHOP_ENTITIES

DUMP_TABLE = {"customers": "customer_dumps", "products": "product_dumps", "orders": "order_dumps",
              "order_items": "order_item_dumps", "payments": "payment_dumps"}


def _raw_from_records(records):
    """Give derived records offsets and decode them into raw-log rows."""
    with_offsets = records.withColumn("offset", F.monotonically_increasing_id()) \
        .withColumn("timestamp", F.current_timestamp())
    return decode_changes(with_offsets).withColumn("ingested_at", F.current_timestamp())


def test_snapshot_records_stage_back_to_the_dump(spark, sf_dir):
    for spec in SHOP_ENTITIES:
        dump = read_table(spark, sf_dir, DUMP_TABLE[spec.name])
        snap = capture.snapshot_to_changes(dump, spec, queries.NEW_DUMP, 7, "2026-07-01 00:00:00")
        recs = capture.to_records(snap, spec, snapshot=True)
        staged = stage(_raw_from_records(recs), spec)
        cols = spec.attribute_names
        got = Counter(tuple(r) for r in staged.select(
            F.col(spec.key).alias("id"), *[F.col(f"after_{c}").alias(c) for c in cols]).collect())
        want = Counter(tuple(r) for r in capture.dump_of(dump, queries.NEW_DUMP)
                       .select("id", *cols).collect())
        assert got == want, spec.name


def test_snapshot_images_use_wire_formats(spark, sf_dir):
    dump = read_table(spark, sf_dir, "product_dumps")
    snap = capture.snapshot_to_changes(dump, PRODUCTS, queries.NEW_DUMP, 7, "2026-07-01 00:00:00")
    image = json.loads(snap.first()["after"])
    assert isinstance(image["id"], int)
    assert isinstance(image["price"], str) and len(image["price"].split(".")[1]) == 2
    assert image["created_at"].endswith("Z") and len(image["created_at"].split(".")[1]) == 7


def test_old_dump_plus_diff_equals_new_dump(spark, sf_dir):
    for spec in SHOP_ENTITIES:
        dump = read_table(spark, sf_dir, DUMP_TABLE[spec.name])
        old = capture.snapshot_to_changes(dump, spec, queries.OLD_DUMP, 1, "2026-04-01 00:00:00")
        diff = capture.diff_to_changes(dump, spec, queries.OLD_DUMP, queries.NEW_DUMP)
        recs = capture.to_records(old, spec, snapshot=True, lsn=F.lit(1).cast("bigint"),
                                  ts=F.lit("2026-04-01").cast("timestamp")).unionByName(
            capture.to_records(diff, spec, lsn=F.lit(2).cast("bigint"),
                               ts=F.lit("2026-07-01").cast("timestamp")))
        raw = _raw_from_records(recs)
        live = latest_state(canonical_events(stage(raw, spec), spec), spec.key) \
            .where(~F.col("is_deleted"))
        cols = spec.attribute_names
        got = Counter(tuple(r) for r in live.select(F.col(spec.key).alias("id"), *cols).collect())
        want = Counter(tuple(r) for r in capture.dump_of(dump, queries.NEW_DUMP)
                       .select("id", *cols).collect())
        assert got == want, spec.name


def test_diff_emits_a_tombstone_after_each_delete(spark, sf_dir):
    diff = queries.diff_to_changes(spark, sf_dir)
    deletes = diff.where("op = 'd'").select("topic", "id")
    tombs = diff.where("is_tombstone").select("topic", "id")
    assert Counter(map(tuple, deletes.collect())) == Counter(map(tuple, tombs.collect()))
