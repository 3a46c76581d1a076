"""Sales, recommendations, payment retries and the source's fields, worked out by hand.

The shop is made up for these tests."""

from __future__ import annotations

import json

import pytest

from tests.test_marts import Log, found
from tidemark.plans import queries as q


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    log = Log()
    for pid, category in ((1, "Home"), (2, "Toys"), (3, None)):
        log.add("products", 0, "c", 0, pid=pid, name="P", category=category, price="1.00")
    log.add("products", 50, "d", 0, pid=2, name="P", category="Toys", price="1.00")
    for order, day, customer in ((1, 5, 1), (2, 6, 1), (3, 40, None), (4, 41, 2)):
        log.add("orders", day, "c", day, pid=order, customer_id=customer, status="new", total_amount="1.00")
    log.add("orders", 45, "d", 41, pid=4, customer_id=2, status="new", total_amount="1.00")
    lines = [(1, 1, 2, "10.00"), (1, 1, 1, "5.00"), (1, 2, 1, "7.50"), (2, 1, 1, "10.00"), (2, 2, None, "1.00"),
             (3, 3, 4, "0.25"), (3, 9, 1, None), (3, None, 1, "2.00"), (4, 1, 1, "99.00"), (4, 2, 1, "99.00")]
    for i, (order, product, quantity, price) in enumerate(lines):
        log.add("order_items", 42, "c", 42, pid=i, order_id=order, product_id=product, quantity=quantity, unit_price=price)
    minutes = iter(range(0, 900, 10))
    for i, (order, method, status) in enumerate([
            (1, "card", "failed"), (1, "cash", "successful"), (2, "card", "failed"), (2, "card", "failed"),
            (2, "cash", "successful"), (3, "card", "failed"), (4, "cash", "pending")]):
        day = 50 + next(minutes) / 1440 * (i + 1)
        log.add("payments", day, "c", day, pid=i, order_id=order, payment_method=method, status=status, amount="1.00")
    return log.save(spark, tmp_path_factory.mktemp("sales"))


def test_category_sales(spark, base):
    assert found(q.category_sales(spark, base), "level", "month", "category", "revenue", "units", "orders", "customers") == sorted([
        ("category_month", "2026-01-01", "Home", "35.00", "4", "2", "1"), ("category_month", "2026-01-01", "Toys", "7.50", "1", "2", "1"),
        ("category_month", "2026-02-01", "None", "3.00", "6", "1", "0"), ("category", "None", "Home", "35.00", "4", "2", "1"),
        ("category", "None", "Toys", "7.50", "1", "2", "1"), ("category", "None", "None", "3.00", "6", "1", "0"),
        ("month", "2026-01-01", "None", "42.50", "5", "2", "1"), ("month", "2026-02-01", "None", "3.00", "6", "1", "0"),
        ("total", "None", "None", "45.50", "11", "3", "1")])


def test_no_sales_have_no_total(spark, tmp_path):
    log = Log().add("products", 0, "c", 0, name="P", category="Home", price="1.00")
    assert q.category_sales(spark, log.save(spark, tmp_path)).count() == 0


def test_bought_together(spark, base):
    # Items of a deleted order count, as long as they aren't deleted themselves.
    assert found(q.bought_together(spark, base), "product_id", "position", "companion_id", "orders_together", "share") == [
        ("1", "1", "2", "3", "1.0"), ("2", "1", "1", "3", "1.0"), ("3", "1", "9", "1", "1.0"), ("9", "1", "3", "1", "1.0")]
    assert {r.lift for r in q.bought_together(spark, base).where("product_id < 3").collect()} == {4 / 3}


def test_payment_retries(spark, base):
    gaps = {(r.method, r.next_method, r.outcome): (r.attempts, r.median_minutes) for r in q.payment_retries(spark, base).collect()}
    # Attempt i is made 10 * i * (i + 1) minutes after day 50.
    assert gaps.pop(("card", None, "none")) == (1, None)
    assert gaps == {("card", "cash", "successful"): (2, pytest.approx((20 + 80) / 2)), ("card", "card", "failed"): (1, pytest.approx(60))}


def test_source_schema_history(spark, tmp_path):
    log = Log()
    log.add("products", 1, "c", 0, name="A", category=None, price=1.5, tags=["x"], Name="B")
    log.add("products", 2, "u", 0, name="A", category={"a": {"b": 1}}, price="1.50", tags=True)
    log.add("products", 3, "d", 0, name="A", category="C", price="1.50")
    log.rows.append((*log.rows[0][:2], 77, log.rows[0][3], json.dumps({"payload": {"before": [1], "after": "x"}}), *log.rows[0][5:]))
    rows = {(r.field, r.type): (r.images, str(r.first_seen)[8:10], str(r.last_seen)[8:10], r.modelled)
            for r in q.source_schema_history(spark, log.save(spark, tmp_path)).collect()}
    assert rows == {
        ("id", "number"): (3, "02", "04", True), ("name", "string"): (3, "02", "04", True), ("Name", "string"): (1, "02", "02", False),
        ("category", "null"): (1, "02", "02", True), ("category", "object"): (1, "03", "03", True), ("category", "string"): (1, "04", "04", True),
        ("price", "number"): (1, "02", "02", True), ("price", "string"): (2, "03", "04", True), ("tags", "array"): (1, "02", "02", False),
        ("tags", "boolean"): (1, "03", "03", False), ("created_at", "string"): (3, "02", "04", True), ("updated_at", "string"): (3, "02", "04", True)}
