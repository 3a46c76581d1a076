"""End to end: change records stream into the raw log in four stages; after each
stage the warehouse is rebuilt and the marts are checked.

The shop, its customer "Alice" and every record are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.plans.models import Models
from tidemark.spec import RAW_SCHEMA, RECORD_SCHEMA
from tidemark.streaming.ingest import IngestPaths, file_records, run_ingest, write_raw_log

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


class Shop:
    """Emits change records the way the connector would, one transaction per change."""

    def __init__(self):
        self.lsn = 1000
        self.offsets: dict[str, int] = {}
        self.rows: dict[tuple[str, int], dict] = {}
        self.clock = T0

    def _record(self, table, row_id, op, before, after):
        self.lsn += 10
        self.clock += dt.timedelta(minutes=5)
        topic = f"shopdb.public.{table}"
        off = self.offsets.get(topic, 0)
        us = int(self.clock.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        key = json.dumps({"schema": {}, "payload": {"id": row_id}}).encode()
        value = None if op is None else json.dumps({"schema": {}, "payload": {
            "before": before, "after": after, "op": op, "ts_us": us + 1000,
            "source": {"db": "shop", "schema": "public", "table": table, "txId": self.lsn,
                       "lsn": self.lsn, "ts_us": us, "snapshot": "false"}}}).encode()
        self.offsets[topic] = off + 1
        return (topic, 0, off, key, value, self.clock)

    def _stamp(self):
        return (self.clock + dt.timedelta(minutes=5)).isoformat() + "Z"

    def create(self, table, row_id, **cols):
        row = {"id": row_id, **cols}
        if table != "order_items":
            row.update(created_at=self._stamp(), updated_at=self._stamp())
        self.rows[(table, row_id)] = row
        return [self._record(table, row_id, "c", None, row)]

    def update(self, table, row_id, **cols):
        before = self.rows[(table, row_id)]
        after = {**before, **cols}
        if "updated_at" in before:
            after["updated_at"] = self._stamp()
        self.rows[(table, row_id)] = after
        return [self._record(table, row_id, "u", before, after)]

    def delete(self, table, row_id):
        before = self.rows.pop((table, row_id))
        return [self._record(table, row_id, "d", before, None),
                self._record(table, row_id, None, None, None)]


def test_four_stages(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = IngestPaths(raw=f"{work}/raw", positions=f"{work}/positions",
                        quarantine=f"{work}/quarantine", checkpoint=f"{work}/ck")
    write_raw_log(spark.createDataFrame([], RAW_SCHEMA), paths.raw)
    shop = Shop()
    stage_no = [0]

    def cycle(records):
        stage_no[0] += 1
        folder = os.path.join(work, "records", f"stage-{stage_no[0]}")
        spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1).write.parquet(folder)
        raw = run_ingest(file_records(spark, os.path.join(work, "records", "*")), paths)
        return Models(raw)

    # Stage 0: a customer, a product at 100, an order of 200 with one item of 2 x 100.
    m = cycle(shop.create("customers", 1, email="alice@example.org", first_name="Alice",
                          last_name="Smith")
              + shop.create("products", 10, name="Lamp", category="Home", price="100.00")
              + shop.create("orders", 100, customer_id=1, status="new", total_amount="200.00")
              + shop.create("order_items", 1000, order_id=100, product_id=10, quantity=2,
                            unit_price="100.00"))
    dc = m.dim_customers().collect()
    assert len(dc) == 1 and dc[0]["is_current"] and not dc[0]["is_deleted"]
    item = m.fct_order_items().collect()[0]
    assert item["line_amount"] == Decimal("200.00") and item["product_sk"] is not None

    # Stage 1: rename, reprice, and a pending card payment of 200.
    m = cycle(shop.update("customers", 1, first_name="Alicia")
              + shop.update("products", 10, price="120.00")
              + shop.create("payments", 500, order_id=100, payment_method="card", status="pending",
                            amount="200.00"))
    names = {r["customer_sk"]: r["first_name"] for r in m.dim_customers().collect()}
    prices = {r["product_sk"]: r["price"] for r in m.dim_products().collect()}
    assert len(names) == 2 and len(prices) == 2
    order = m.fct_orders().collect()[0]
    pay = m.fct_payments().collect()[0]
    item = m.fct_order_items().collect()[0]
    assert names[order["customer_sk"]] == "Alice"
    assert names[pay["customer_sk"]] == "Alicia"
    assert prices[item["product_sk"]] == Decimal("100.00")
    assert pay["successful_amount"] == Decimal("0.00")

    # Stage 2: the order is paid and the payment succeeds.
    m = cycle(shop.update("orders", 100, status="paid")
              + shop.update("payments", 500, status="successful"))
    assert m.fct_orders().collect()[0]["status"] == "paid"
    pay = m.fct_payments().collect()[0]
    assert pay["status"] == "successful" and pay["successful_amount"] == Decimal("200.00")

    # Stage 3: the payment is deleted; its fact stays, flagged, with both amounts.
    m = cycle(shop.delete("payments", 500))
    pay = m.fct_payments().collect()[0]
    assert pay["is_deleted"] and pay["status"] == "successful"
    assert pay["amount"] == Decimal("200.00") and pay["successful_amount"] == Decimal("200.00")
    assert m.current(m_spec("payments")).where(F.col("is_deleted")).count() == 1


def m_spec(name):
    from tidemark.spec import BY_NAME
    return BY_NAME[name]
