"""Dimensions, facts, reports and checks on a small shop, with the results worked out by hand.

The shop and everything in it are made up for these tests. Times are days after T0.
"""

from __future__ import annotations

import pytest

from tests.test_history import row, ts
from tidemark.plans import queries as q
from tidemark.plans.build import QualityGateError, build_warehouse
from tidemark.plans.checks import SeedBounds
from tidemark.spec import RAW_SCHEMA


class Log:
    """Collects raw-log rows; each change is a transaction of its own, in order."""

    def __init__(self):
        self.rows: list[tuple] = []

    def add(self, table, day, op, created, pid=1, **columns):
        n = len(self.rows) + 1
        image = {"id": pid, **columns, "created_at": ts(created).isoformat() + "Z",
                 "updated_at": ts(day).isoformat() + "Z"}
        before, after = (image, None) if op == "d" else (None, image)
        added = list(row(op, n, n, n, day, before, after, pid, table))
        flag = "true" if op == "r" else "false"
        added[4] = added[4].replace('"lsn"', f'"snapshot": "{flag}", "lsn"')
        self.rows.append(tuple(added))
        return self

    def save(self, spark, folder) -> str:
        spark.createDataFrame(self.rows, RAW_SCHEMA).write.parquet(f"{folder}/raw_changes.parquet")
        return str(folder)


def shop() -> Log:
    log = Log()
    log.add("customers", 0, "c", 0, email="a@x.org", first_name="Ann", last_name="Lee")
    log.add("customers", 1, "c", 1, pid=2, email="b@x.org", first_name="Bob", last_name="Ray")
    log.add("products", 0, "c", 0, name="Cup", category="Home", price="10.00")
    log.add("orders", 5, "c", 5, customer_id=1, status="paid", total_amount="20.00")
    log.add("order_items", 5, "c", 5, order_id=1, product_id=1, quantity=2, unit_price="10.00")
    log.add("products", 6, "u", 0, name="Cup", category="Home", price="12.00")
    log.add("customers", 10, "u", 0, email="a@x.org", first_name="Anna", last_name="Lee")
    log.add("payments", 11, "c", 11, order_id=1, payment_method="card", status="successful", amount="20.00")
    log.add("orders", 40, "c", 40, pid=2, customer_id=1, status="new", total_amount="12.00")
    log.add("order_items", 40, "c", 40, pid=2, order_id=2, product_id=1, quantity=1, unit_price="12.00")
    log.add("customers", 41, "d", 1, pid=2, email="b@x.org", first_name="Bob", last_name="Ray")
    return log


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return shop().save(spark, tmp_path_factory.mktemp("shop"))


def found(df, *columns):
    return sorted((tuple(str(r[c]) for c in columns) for r in df.collect()))


def day(n):
    return str(ts(n))


def test_dimensions(spark, base):
    customers = q.dim_customers(spark, base)
    assert found(customers, "customer_id", "first_name", "is_deleted", "valid_from", "valid_to", "is_current") == [
        ("1", "Ann", "False", day(0), day(10), "False"), ("1", "Anna", "False", day(10), "None", "True"),
        ("2", "Bob", "False", day(1), day(41), "False"), ("2", "Bob", "True", day(41), "None", "True")]
    assert found(q.dim_products(spark, base), "price", "valid_from", "valid_to", "is_current") == [
        ("10.00", day(0), day(6), "False"), ("12.00", day(6), "None", "True")]
    assert found(q.active_customer_versions(spark, base), "customer_id", "first_name") == [("1", "Anna")]
    assert found(q.active_product_versions(spark, base), "product_id", "price") == [("1", "12.00")]
    assert q.customer_version_changes(spark, base).count() == 1
    assert q.version_counts(spark, base).count() == 3


def test_facts_take_the_version_of_their_time(spark, base):
    names = {r["customer_sk"]: r["first_name"] for r in q.dim_customers(spark, base).collect()}
    prices = {r["product_sk"]: str(r["price"]) for r in q.dim_products(spark, base).collect()}
    orders = q.fct_orders(spark, base).collect()
    assert {(r["order_id"], names[r["customer_sk"]], r["order_date_sk"]) for r in orders} == {
        (1, "Ann", 20260106), (2, "Anna", 20260210)}
    items = q.fct_order_items(spark, base).collect()
    assert {(r["order_item_id"], prices[r["product_sk"]], names[r["customer_sk"]], str(r["line_amount"]))
            for r in items} == {(1, "10.00", "Ann", "20.00"), (2, "12.00", "Anna", "12.00")}
    payments = q.fct_payments(spark, base).collect()
    assert [(r["payment_id"], names[r["customer_sk"]], str(r["successful_amount"])) for r in payments] == [
        (1, "Anna", "20.00")]


def test_reports_as_of_the_order(spark, base):
    assert found(q.order_customer_as_of(spark, base), "order_id", "first_name") == [("1", "Ann"), ("2", "Anna")]
    assert found(q.order_item_product_as_of(spark, base), "order_item_id", "price") == [("1", "10.00"), ("2", "12.00")]
    assert found(q.payment_customer_as_of(spark, base), "payment_id", "first_name") == [("1", "Anna")]
    assert found(q.revenue_by_month_customer_as_of(spark, base), "year", "month", "first_name", "revenue", "orders") == [
        ("2026", "1", "Ann", "20.00", "1"), ("2026", "2", "Anna", "12.00", "1")]


HISTORY_CHECKS = ["check_contiguous", "check_current_flag", "check_one_current", "check_positive_interval",
                  "check_version_start_unique", "check_relationships"]


def test_a_clean_shop_passes(spark, base):
    for name in [*HISTORY_CHECKS, "check_unique"]:
        assert getattr(q, name)(spark, base).count() == 0, name
    assert all(r["nulls"] == 0 for r in q.check_not_null(spark, base).collect())


def test_violations_show_up(spark, tmp_path):
    log = shop()
    # A later snapshot is dated back to the product's creation: two versions start then,
    # and the one before it ends before it starts.
    log.add("products", 50, "r", 0, name="Cup", category="Home", price="15.00")
    # An order of a customer that was never captured has no version to point at.
    log.add("orders", 51, "c", 51, pid=3, customer_id=77, status="new", total_amount="1.00")
    base = log.save(spark, tmp_path)
    assert found(q.check_version_start_unique(spark, base), "entity", "id") == [("products", "1")]
    assert found(q.check_positive_interval(spark, base), "entity", "id", "valid_from", "valid_to") == [
        ("products", "1", day(6), day(0))]
    assert {r["entity"] for r in q.check_contiguous(spark, base).collect()} == {"products"}
    assert q.check_one_current(spark, base).count() == 0
    nulls = {(r["model"], r["column"]) for r in q.check_not_null(spark, base).collect() if r["nulls"]}
    assert nulls == {("fct_orders", "customer_sk")}


def test_the_build_fails_on_violations_alone(spark, tmp_path):
    log = shop()
    log.add("payments", 42, "c", 42, pid=2, order_id=2, payment_method="cash", status="successful", amount="12.00")
    raw = spark.createDataFrame(log.rows, RAW_SCHEMA)
    bounds = SeedBounds(customers=1, products=1, orders=2)
    report = build_warehouse(raw, str(tmp_path / "clean"), on_violation="fail", bounds=bounds)
    assert report.where("kind = 'check'").select("rows", "status").distinct().collect() == [(0, "passed")]
    assert report.where("kind = 'model' and status = 'written'").count() == 21
    with pytest.raises(QualityGateError, match="check_row_count"):
        build_warehouse(raw, str(tmp_path / "other"), on_violation="fail", bounds=SeedBounds(customers=3, products=1, orders=2))
