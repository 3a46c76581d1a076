"""Strict ingest stops before invalid records, and live figures follow every change.

All records are made up for these tests."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_history import ts
from tests.test_marts import Log
from tests.test_streaming import TOPIC, coordinates, rec, setup_paths, stored
from tidemark.spec import INGEST_GROUP, POSITIONS_SCHEMA, RAW_SCHEMA, RECORD_SCHEMA
from tidemark.streaming.ingest import current_positions, read_positions_log, read_raw_log
from tidemark.streaming.live import follow_sales, raw_log_stream, sales
from tidemark.streaming.strict import InvalidRecordError, ingest_until_invalid


def test_partitions_stop_before_invalid_records(spark):
    _, paths = setup_paths(spark, [stored(3, "Old")])
    bad = lambda offset, partition=0: rec(offset, "", partition, b"[]")
    rows = [*(rec(o, "A") for o in range(1, 6)), rec(6, "A"), bad(6), rec(7, "A"), rec(7, "A"), rec(8, "A"),
            *(rec(o, "B", 1) for o in range(4)), bad(0, 2), (None, 1, 5, None, None, None), (TOPIC, None, 5, None, None, None)]
    saved = spark.createDataFrame([(INGEST_GROUP, TOPIC, 0, 2, ts(0)), (INGEST_GROUP, TOPIC, 3, 9, ts(0))], POSITIONS_SCHEMA)
    run = lambda rows, positions, on_stop="report": {r.partition: tuple(r)[2:] for r in ingest_until_invalid(
        spark.createDataFrame(rows, RECORD_SCHEMA), positions, paths, on_stop=on_stop).collect()}
    # start, next, reason, appended, held back
    assert run(rows, saved) == {0: (2, 6, "bad_value", 3, 3), 1: (0, 4, None, 4, 0), 2: (0, 0, "bad_value", 0, 1), 3: (9, 9, None, 0, 0)}
    assert {k[2] for k in coordinates(read_raw_log(spark, paths.raw)) if k[1] == 0} == {2, 3, 4, 5}
    reached = lambda: current_positions(read_positions_log(spark, paths.positions), INGEST_GROUP).withColumn(
        "group_id", F.lit(INGEST_GROUP)).withColumn("committed_at", F.current_timestamp())
    again = run(rows, reached())
    assert {p: (r[1], r[3]) for p, r in again.items()} == {0: (6, 0), 1: (4, 0), 2: (0, 0), 3: (9, 0)}
    with pytest.raises(InvalidRecordError, match="-0 at 6 .*-2 at 0"):
        run(rows, reached(), "fail")
    # Once the record is mended, its partition goes on.
    assert run([r for r in rows if r[4] != b"[]"], reached())[0] == (6, 9, None, 3, 0)


def expected_sales(rows: list[tuple]) -> dict:
    """Latest state of every order by log position, added up by hour and status."""
    latest = {}
    for r in rows:
        if r[0] == "shopdb.public.orders" and not r[6]:
            key, order = (r[10] is None, r[10] or 0, r[2]), json.loads(r[3])["id"]
            if order not in latest or key > latest[order][0]:
                latest[order] = (key, r)
    out = defaultdict(lambda: [0, Decimal(0)])
    for _, r in latest.values():
        after = json.loads(r[4])["payload"]["after"]
        if after:
            cell = out[(after["created_at"][:13], after["status"])]
            cell[0] += 1
            cell[1] += Decimal(after["total_amount"])
    return {k: tuple(v) for k, v in out.items()}


def test_live_sales_after_every_delivery(spark, tmp_path):
    log, draw = Log(), random.Random(4)
    for day in range(60):
        order = draw.randint(1, 9)
        log.add("orders", day, draw.choice("cuuud"), order % 3, pid=order, customer_id=1,
                status=draw.choice(["new", "paid"]), total_amount=f"{draw.randint(1, 99)}.{draw.randint(10, 99)}")
    log.rows.append((*log.rows[5][:2], 999, *log.rows[5][3:]))                  # sent again at another offset
    log.rows.append((*log.rows[9][:10], None, *log.rows[9][11:]))              # no log position: counts as the latest
    draw.shuffle(log.rows)
    folder = str(tmp_path / "log")
    for start in range(0, len(log.rows), 21):
        spark.createDataFrame(log.rows[start:start + 21], RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        follow_sales(raw_log_stream(spark, folder, 1), str(tmp_path / "figures"), str(tmp_path / "checkpoint")).awaitTermination()
        found = {(r.hour.strftime("%Y-%m-%dT%H"), r.status): (r.orders, r.amount) for r in sales(spark, str(tmp_path / "figures")).collect()}
        assert found == expected_sales(log.rows[:start + 21])
