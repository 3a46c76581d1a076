"""Physical plans have the intended shape: JVM-only expressions, no nested-loop or
cartesian joins, topic filters pushed into the raw-log scan, pruned read schemas."""

from __future__ import annotations

import pytest

from tidemark.plans import queries


@pytest.fixture(autouse=True)
def full_plan_strings(spark):
    """Print whole field lists and scan metadata in plan strings."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fct_orders", "fct_order_items", "fct_payments", "dim_products",
                                  "check_change_sequence", "decode_changes", "append_raw"])
def test_no_python_and_no_nested_loops(spark, sf_dir, name):
    text = plan_text(getattr(queries, name)(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_topic_filter_and_columns_reach_the_scan(spark, sf_dir):
    text = plan_text(queries.int_products_current(spark, sf_dir))
    pushed = text.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(kafka_topic,shopdb.public.products)" in pushed
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "processed_ts" not in read_schema and "ingested_at" not in read_schema


def test_latest_state_combines_before_the_shuffle(spark, sf_dir):
    text = plan_text(queries.int_products_current(spark, sf_dir))
    assert "partial_max" in text


def test_envelope_parsed_once(spark, sf_dir):
    text = plan_text(queries.decode_changes(spark, sf_dir))
    assert text.count("parseJson") == 2          # the key and the value, once each


def test_dimension_reads_the_change_log_once(spark, sf_dir):
    """Its passes run on written segments, so the log itself isn't in the plan any more."""
    text = plan_text(queries.dim_products(spark, sf_dir))
    assert "raw_changes" not in text


@pytest.mark.parametrize("name, most", [
    ("check_source_contract", 3), ("diff_to_changes", 1), ("missing_changes", 11), ("check_updated_at_advances", 2),
    ("check_change_sequence", 5), ("check_not_null", 18)])
def test_tables_are_read_few_times(spark, sf_dir, name, most):
    """Narrow columns are written once, so the large tables themselves aren't read for every rule."""
    text = plan_text(getattr(queries, name)(spark, sf_dir))
    assert text.count("FileScan") <= most
    assert text.count("raw_changes.parquet") <= (13 if name == "check_not_null" else 1)
