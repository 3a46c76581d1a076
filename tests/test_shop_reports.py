"""Order and customer reports, audits and the refresh, on a small made-up shop.

Results are worked out by hand; the refresh is compared with a full build.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.test_history import ts
from tests.test_marts import day, found, shop
from tidemark.operators import lookup, sink
from tidemark.plans import refresh, reports
from tidemark.plans.reconcile import reconcile
from tidemark.plans import warehouse as W
from tidemark.spec import CUSTOMERS, ORDERS, RAW_SCHEMA


@pytest.fixture(scope="module")
def log(spark):
    own = shop()
    own.add("orders", 6, "u", 5, customer_id=1, status="paid", total_amount="21.00")       # same state
    own.add("orders", 8, "u", 5, customer_id=1, status="shipped", total_amount="20.00")
    own.add("orders", 50, "d", 40, pid=2, customer_id=1, status="new", total_amount="12.00")
    return spark.createDataFrame(own.rows, RAW_SCHEMA)


def test_order_lifecycle(log):
    steps = reports.order_lifecycle(W.events(log, ORDERS))
    assert found(steps, "state", "next_state", "steps", "median_hours", "longest_hours") == [
        ("deleted", "open", "1", "None", "None"), ("new", "deleted", "1", "240.0", "240.0"),
        ("paid", "shipped", "1", "72.0", "72.0"), ("shipped", "open", "1", "None", "None")]


def test_medians_match_sorted_values(spark):
    groups = {"a": [5], "b": [1, 100], "c": [7, 7, 7, 900, -20], "d": [0, 9, 10, 11, 25, 26], "e": [None]}
    rows = spark.createDataFrame([(k, v) for k, own in groups.items() for v in own], "k string, v long")
    assert found(reports.medians(rows, "k", "v", 10), "k", "median") == [
        ("a", "5.0"), ("b", "50.5"), ("c", "7.0"), ("d", "10.5")]


def test_customer_cohorts(spark):
    rows = [(1, 1, 0, "10.00", False), (2, 1, 3, "5.00", False), (3, 1, 64, None, False), (4, 2, 1, "1.00", False),
            (5, 2, 70, "9.00", True), (6, None, 1, "1.00", False), (7, 3, None, "1.00", False)]
    orders = spark.createDataFrame([(i, c, ts(d) if d is not None else None, a, x) for i, c, d, a, x in rows],
                                   "order_id long, customer_id long, created_at timestamp, total_amount string, is_deleted boolean")
    cohorts = reports.customer_cohorts(orders.withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)")))
    got = sorted((r.months_later, r.customers, r.orders, str(r.revenue), r.retention) for r in cohorts.collect())
    assert got[0] == (0, 2, 3, "16.00", 1.0) and got[1][1:] == (1, 1, "0.00", 0.5) and len(got) == 2


def test_start_positions_name_every_partition(spark):
    records = spark.createDataFrame([("t", 0, 5), ("t", 0, 6), ("t", 0, 6), ("t", 1, 3), ("t", 2, 9), ("t", None, 1)],
                                    "topic string, partition int, offset long")
    saved = spark.createDataFrame([("g", "t", 0, 6), ("g", "t", 2, 4), ("g", "t", 3, 8), ("other", "t", 1, 9)],
                                  "group_id string, topic string, partition int, next_offset long")
    got = sink.start_positions(records, saved, "g")
    assert found(got, *got.columns[1:]) == [("0", "6", "5", "6", "1"), ("1", "None", "3", "3", "1"),
                                            ("2", "4", "9", "9", "1"), ("3", "8", "None", "8", "0")]


def test_missing_changes(spark, log):
    topic = ORDERS.topic
    expected = spark.createDataFrame([(topic, 1, "u"), (topic, 2, "d"), (topic, 2, "c"), (topic, 3, "c"), (topic, 1, "d")],
                                     "topic string, id long, op string")
    since = spark.createDataFrame([(topic, ts(7))], "topic string, since timestamp")
    assert found(lookup.missing_changes(expected, log, since), "id", "op") == [("1", "d"), ("3", "c")]


def test_reconcile(spark, log):
    """At day 20 customer 1 is called Anna; customer 2 is live, and customer 3 unknown."""
    rows = [(1, "a@x.org", "Ann", "Lee", ts(0), ts(10), ts(20)), (3, "c@x.org", "Cy", "Fox", ts(0), ts(0), ts(19))]
    dump = spark.createDataFrame(rows, "id long, email string, first_name string, last_name string, "
                                       "created_at timestamp, updated_at timestamp, dump_at timestamp")
    same_day = dump.withColumn("dump_at", F.lit(ts(20)).cast("timestamp"))
    got = reconcile(W.events(log, CUSTOMERS), same_day, CUSTOMERS)
    assert found(got, "id", "problem", "differing") == [
        ("1", "different", "['first_name']"), ("2", "not_dumped", "None"), ("3", "not_logged", "None")]


def test_refresh_equals_a_full_build(spark, log, tmp_path):
    old_log = log.where("kafka_offset <= 6")
    new = log.where("kafka_offset > 6")
    old = refresh.build_marts(old_log, f"{tmp_path}/old")
    full = refresh.build_marts(log, f"{tmp_path}/full")
    got = refresh.refresh_marts(old, log, new, f"{tmp_path}/new")
    for name, mart in got.items():
        assert Counter(mart.table.collect()) == Counter(full[name].collect()), name
    for r in refresh.changes_per_mart(got).collect():
        before, after = Counter(old[r.mart].collect()), Counter(full[r.mart].collect())
        assert (r.added, r.removed, r.unchanged) == (
            (after - before).total(), (before - after).total(), (after & before).total())
