"""Figures that follow the change stream: orders and their value per hour and status.

The latest state of every order is kept in the stream's state store. When it changes, the
order is taken out of the figures where it was and put in where it belongs now. Each batch
adds these few changes to the figures of the batch before, so neither the log nor the
other orders are read again."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.latest import log_position
from tidemark.plans.warehouse import events
from tidemark.spec import ORDERS, RAW_SCHEMA

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FIGURES = "hour timestamp, status string, orders bigint, amount decimal(22,2)"
# Position in the log, then what the figures need. Amounts are in cents.
STATE = "unplaced boolean, lsn long, offset long, partition int, live boolean, hour timestamp, status string, cents long"


def _moves(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The order leaves the figures with its old state and joins them with its new one."""
    old = state.get if state.exists else None
    rows = pd.concat(batches)
    new = max((tuple(None if pd.isna(v) else v for v in r) for r in rows.drop(columns="order_id").itertuples(index=False)),
              key=lambda r: (r[0], r[1] or 0, r[2], r[3]))
    if old is not None and (old[0], old[1] or 0, old[2], old[3]) >= (new[0], new[1] or 0, new[2], new[3]):
        return
    state.update(new)
    moved = [(s[5], s[6], sign, sign * s[7]) for s, sign in ((old, -1), (new, 1)) if s is not None and s[4]]
    yield pd.DataFrame(moved, columns=["hour", "status", "orders", "cents"]).astype({"hour": "datetime64[ns]"})


def order_moves(log: DataFrame) -> DataFrame:
    """Changes to the figures (hour, status, orders, cents) from a stream of raw-log rows."""
    position = log_position()
    orders = events(log, ORDERS).select(
        "order_id", position["lsn_null"].alias("unplaced"), position["lsn"].alias("lsn"), position["offset"].alias("offset"),
        position["partition"].alias("partition"), F.coalesce(~F.col("is_deleted"), F.lit(False)).alias("live"),
        F.date_trunc("hour", "created_at").alias("hour"), "status",
        F.coalesce((F.col("total_amount") * 100).cast("long"), F.lit(0)).alias("cents"))
    return orders.groupBy("order_id").applyInPandasWithState(
        _moves, "hour timestamp, status string, orders long, cents long", STATE, "update", GroupStateTimeout.NoTimeout)


def follow_sales(log: DataFrame, figures: str, checkpoint: str):
    """Start the stream that keeps the figures below ``figures`` up to date, and drain what
    there is. Started again with the same ``checkpoint``, it goes on where it stopped.

    Each batch has a folder of its own, so one that runs twice replaces itself."""
    spark = log.sparkSession

    def add(changes: DataFrame, batch: int) -> None:
        moved = changes.select("hour", "status", "orders", (F.col("cents") / F.lit(Decimal(100))).cast("decimal(38,2)").alias("amount"))
        rows = moved if batch == 0 else moved.unionByName(sales(spark, figures, batch - 1))
        (rows.groupBy("hour", "status").agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
         .where("orders <> 0").write.mode("overwrite").parquet(f"{figures}/batch={batch}"))

    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)                 # keeps the state on disk, not in an executor's memory
    try:
        return (order_moves(log).writeStream.outputMode("update").foreachBatch(add)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STORE, before)


def sales(spark: SparkSession, figures: str, batch: int | None = None) -> DataFrame:
    """The figures after ``batch``, or after the last one."""
    if batch is None:
        batches = spark.read.option("basePath", figures).schema(f"{FIGURES}, batch int").parquet(figures)
        batch = batches.select("batch").agg(F.max("batch")).first()[0]
        if batch is None:
            return spark.createDataFrame([], FIGURES)
    return spark.read.schema(FIGURES).parquet(f"{figures}/batch={batch}")


def raw_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw log's Parquet files as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)
