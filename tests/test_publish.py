"""Publishing builds: readers see the last one that passed. The shop is made up."""

from __future__ import annotations

from tests.test_marts import shop
from tidemark.plans import publish
from tidemark.spec import RAW_SCHEMA


def test_readers_keep_the_last_good_build(spark, tmp_path):
    log, root = shop(), str(tmp_path / "published")
    build = lambda number: publish.publish(spark.createDataFrame(log.rows, RAW_SCHEMA), root, number)
    assert publish.live_build(spark, root) is None
    assert build(0) == [] and publish.live_build(spark, root) == 0
    assert spark.table("marts.fct_orders").count() == 2 and spark.table("stg.stg_orders_cdc").count() == 2
    # An order of an unknown customer has no version to point at.
    log.add("orders", 51, "c", 51, pid=3, customer_id=77, status="new", total_amount="1.00")
    assert build(1) == ["check_not_null"] and publish.live_build(spark, root) == 0
    assert spark.table("marts.fct_orders").count() == 2 and spark.table("int.int_orders_events").count() == 2
    log.rows.pop()
    log.add("orders", 52, "c", 52, pid=3, customer_id=1, status="new", total_amount="1.00")
    assert build(2) == [] and publish.live_build(spark, root) == 2
    assert spark.table("marts.fct_orders").count() == 3 and spark.table("int.int_orders_events").count() == 3
    # Readers of one build only read that build's files.
    plan = spark.table("marts.fct_orders")._jdf.queryExecution().executedPlan().toString()
    assert "build" in plan.split("PartitionFilters: ")[1].split("]")[0]
    # Another warehouse in the same catalog starts unpublished.
    assert publish.live_build(spark, root + "-other") is None
