"""Deliveries of change records played one after the other, with the marts after each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.models import Models
from tidemark.session import apply_required_conf, new_work_dir
from tidemark.sources import read_table
from tidemark.spec import INGEST_GROUP, RECORD_SCHEMA
from tidemark.streaming.ingest import IngestPaths, ingest_batch, read_raw_log

COLUMNS = {"mart": "string", "id": "bigint", "first_name": "string", "price": "decimal(12,2)",
           "is_current": "boolean", "status": "string", "amount": "decimal(23,2)",
           "successful_amount": "decimal(12,2)", "is_deleted": "boolean"}


def mart_rows(models: Models) -> DataFrame:
    """The rows of all marts in one shape; facts carry name and price of their versions."""
    customers, products = models.dim_customers(), models.dim_products()
    names = customers.select("customer_sk", "first_name")
    prices = products.select("product_sk", "price")

    def shaped(rows: DataFrame, mart: str, key: str, amount: str | None = None) -> DataFrame:
        own = {"mart": F.lit(mart), "id": F.col(key), "amount": F.col(amount) if amount else F.lit(None)}
        return rows.select(*[own.get(c, F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c)
                             for c, t in COLUMNS.items()])

    return reduce(DataFrame.union, [
        shaped(customers, "dim_customers", "customer_id"),
        shaped(products, "dim_products", "product_id"),
        shaped(models.fct_orders().join(names, "customer_sk", "left"), "fct_orders", "order_id", "total_amount"),
        shaped(models.fct_order_items().join(names, "customer_sk", "left").join(prices, "product_sk", "left"),
               "fct_order_items", "order_item_id", "line_amount"),
        shaped(models.fct_payments().join(names, "customer_sk", "left"), "fct_payments", "payment_id", "amount")])


def play_deliveries(records: DataFrame, folder: str) -> DataFrame:
    """Ingest the records of each ``stage`` in turn into a new raw log below ``folder``,
    rebuild the marts and return their rows after every stage.

    Invalid records go to the quarantine with their reason."""
    spark = records.sparkSession
    paths = IngestPaths(f"{folder}/raw_log", f"{folder}/positions", f"{folder}/quarantine", f"{folder}/checkpoint")
    stages = [r[0] for r in records.select("stage").distinct().orderBy("stage").collect()]     # one a delivery
    for number, stage in enumerate(stages):
        batch = records.where(F.col("stage") == stage).select(*RECORD_SCHEMA.fieldNames())
        ingest_batch(batch, number, paths, INGEST_GROUP, resume=False)
        models = Models(read_raw_log(spark, paths.raw), target=f"{folder}/models-{number}")
        (mart_rows(models).select(F.lit(stage).cast("int").alias("stage"), *COLUMNS)
         .write.mode("append").parquet(f"{folder}/marts"))
    schema = ", ".join(f"{c} {t}" for c, t in {"stage": "int", **COLUMNS}.items())
    return spark.read.schema(schema).parquet(f"{folder}/marts") if stages else spark.createDataFrame([], schema)


def e2e_scenario(spark: SparkSession, base: str) -> DataFrame:
    """The shop's story of creating, renaming, paying and deleting, delivery by delivery."""
    apply_required_conf(spark)
    return play_deliveries(read_table(spark, base, "staged_records"), new_work_dir(spark, "scenario"))
