"""Latest state, type-2 history and the calendar on small change logs built here.

Each test writes a few raw-log rows for one made-up product or customer and
checks one rule of the models.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidemark.operators.calendar import dim_date
from tidemark.plans import warehouse as W
from tidemark.spec import CUSTOMERS, PRODUCTS, RAW_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def ts(days):
    return T0 + dt.timedelta(days=days)


def image(name="A", price="10.00", created=0, updated=0, category="Home"):
    return {"id": 1, "name": name, "category": category, "price": price,
            "created_at": ts(created).isoformat() + "Z", "updated_at": ts(updated).isoformat() + "Z"}


def row(op, offset, lsn, tx, when, before=None, after=None, pid=1, topic="products"):
    env = None if op is None else json.dumps(
        {"payload": {"op": op, "before": before, "after": after, "source": {"lsn": lsn}}})
    return (f"shopdb.public.{topic}", 0, offset, json.dumps({"id": pid}), env, op, op is None,
            "shop", "public", topic, lsn if op else None, tx if op else None,
            ts(when) if op else None, None, ts(when))


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def dim(spark, rows):
    return W.dim_products(raw(spark, rows))


def versions(df):
    """Version tuples ordered by start time."""
    out = [(r["name"], r["price"] and str(r["price"]), r["is_deleted"], r["valid_from"],
            r["valid_to"], r["is_current"]) for r in df.collect()]
    return sorted(out, key=lambda v: (v[3], v[4] is None, v[4] or v[3]))


def test_highest_lsn_wins_not_offset(spark):
    rows = [row("c", 1, 20, 1, 1, after=image("new")), row("u", 2, 10, 2, 2, after=image("old"))]
    cur = W.current(raw(spark, rows), PRODUCTS).collect()
    assert [r["name"] for r in cur] == ["new"]


def test_null_lsn_counts_as_latest(spark):
    rows = [row("c", 1, 10, 1, 1, after=image("a")), row("u", 2, None, 2, 2, after=image("b"))]
    cur = W.current(raw(spark, rows), PRODUCTS).collect()
    assert [r["name"] for r in cur] == ["b"]


def test_changes_inside_one_transaction_collapse(spark):
    rows = [row("c", 1, 10, 1, 1, after=image("A")),
            row("u", 2, 20, 2, 2, after=image("B")), row("u", 3, 21, 2, 2, after=image("A"))]
    assert len(dim(spark, rows).collect()) == 1


def test_create_and_delete_in_one_transaction_leave_one_deleted_version(spark):
    rows = [row("c", 1, 10, 1, 1, after=image("A")), row("d", 2, 11, 1, 1, before=image("A")),
            row(None, 3, None, None, 1)]
    out = dim(spark, rows).collect()
    assert len(out) == 1 and out[0]["is_deleted"] and out[0]["name"] == "A"


def test_untracked_change_opens_no_version_but_moves_current_state(spark):
    rows = [row("c", 1, 10, 1, 1, after=image("A", updated=1)),
            row("u", 2, 20, 2, 2, before=image("A", updated=1), after=image("A", updated=2))]
    assert len(dim(spark, rows).collect()) == 1
    cur = W.current(raw(spark, rows), PRODUCTS).collect()[0]
    assert cur["updated_at"] == ts(2)


@pytest.mark.parametrize("middle", ["B", None])
def test_a_b_a_across_transactions_gives_three_versions(spark, middle):
    rows = [row("c", 1, 10, 1, 1, after=image("A")),
            row("u", 2, 20, 2, 2, after=image(middle)), row("u", 3, 30, 3, 3, after=image("A"))]
    out = versions(dim(spark, rows))
    assert len(out) == 3
    assert [v[5] for v in sorted(out, key=lambda v: v[3])] == [False, False, True]


def test_backdated_snapshot_gives_inverted_interval(spark):
    rows = [row("r", 1, 10, 1, 5, after=image("A", created=0)),
            row("u", 2, 20, 2, 10, after=image("B", created=0)),
            row("r", 3, 30, 3, 20, after=image("C", created=0))]
    out = {v[0]: v for v in versions(dim(spark, rows))}
    assert out["A"][3] == ts(0) and out["A"][4] == ts(10)
    assert out["B"][3] == ts(10) and out["B"][4] == ts(0)      # inverted: valid_to < valid_from
    assert out["C"][5]


def test_delete_then_recreate(spark):
    rows = [row("c", 1, 10, 1, 1, after=image("A")), row("d", 2, 20, 2, 2, before=image("A")),
            row(None, 3, None, None, 2), row("c", 4, 30, 3, 3, after=image("A"))]
    out = sorted(versions(dim(spark, rows)), key=lambda v: v[3])
    assert [v[2] for v in out] == [False, True, False]
    assert out[1][3] == ts(2) and out[1][4] == ts(3)


def test_surrogate_key_is_md5_of_id_and_lsn(spark):
    rows = [row("c", 1, 28182856, 1, 1, after=image("A"), pid=42)]
    out = dim(spark, rows).collect()
    assert out[0]["product_sk"] == "55ab8a5c8707f4c0928d0ebba573ab7b"


def cust(name):
    return {"id": 1, "email": "a@x", "first_name": name, "last_name": "Z",
            "created_at": ts(0).isoformat() + "Z", "updated_at": ts(0).isoformat() + "Z"}


def order(oid, day):
    return {"id": oid, "customer_id": 1, "status": "new", "total_amount": "5.00",
            "created_at": ts(day).isoformat() + "Z", "updated_at": ts(day).isoformat() + "Z"}


def test_fact_on_boundary_takes_newer_version_and_early_fact_gets_null(spark):
    rows = [row("c", 1, 10, 1, 1, after=cust("Alice"), topic="customers"),
            row("u", 2, 20, 2, 5, after=cust("Alicia"), topic="customers"),
            row("c", 1, 11, 3, 5, after=order(7, 5), pid=7, topic="orders"),
            row("c", 2, 12, 4, 0, after=order(8, 0), pid=8, topic="orders")]
    r = raw(spark, rows)
    dc = W.dim_customers(r)
    names = {x["customer_sk"]: x["first_name"] for x in dc.collect()}
    facts = {x["order_id"]: x["customer_sk"] for x in W.fct_orders(r, dim_cust=dc).collect()}
    assert names[facts[7]] == "Alicia"
    assert facts[8] is None


def test_calendar_size_and_iso_parts(spark):
    cal = dim_date(spark)
    assert cal.count() == 5844
    assert cal.where("is_weekend").count() == 1670
    rows = {r["date"].isoformat(): r for r in cal.where(
        "date in (date'2021-01-03', date'2024-12-30')").collect()}
    a, b = rows["2021-01-03"], rows["2024-12-30"]
    assert (a["year"], a["week"], a["day_of_week"], a["date_sk"]) == (2021, 53, 7, 20210103)
    assert (b["year"], b["week"], b["day_of_week"], b["month_name"]) == (2024, 1, 1, "December")


def test_calendar_has_no_gaps(spark):
    from tidemark.plans.checks import calendar_check
    assert calendar_check(spark).count() == 0


def test_reversed_calendar_bounds_are_rejected(spark):
    with pytest.raises(ValueError):
        dim_date(spark, "2021-01-02", "2021-01-01")


def test_customers_spec_tracks_names_and_email():
    assert CUSTOMERS.tracked == ("email", "first_name", "last_name")
