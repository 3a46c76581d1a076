"""Batch readers.

Tables are Parquet, one folder or file per table name below a base path. Readers
declare the schema instead of inferring it, so column pruning and predicate
pushdown reach the scan and a missing column fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import POSITIONS_SCHEMA, RAW_SCHEMA, RECORD_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base``."""
    return spark.read.parquet(table_path(base, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, base: str, topics: list[str] | None = None,
             name: str = "raw_changes") -> DataFrame:
    """Scan the raw change log, optionally only some topics.

    The topic filter is a plain column predicate, so it is pushed to the Parquet
    scan (and prunes partitions when the log is partitioned by ``kafka_topic``).
    """
    df = _conform(read_table(spark, base, name), RAW_SCHEMA)
    if topics:
        df = df.where(F.col("kafka_topic").isin(list(topics)))
    return df


def read_records(spark: SparkSession, base: str, name: str = "change_records") -> DataFrame:
    """Change records as landed from the broker (Kafka source columns)."""
    return _conform(read_table(spark, base, name), RECORD_SCHEMA)


def read_positions(spark: SparkSession, base: str, name: str = "consumer_positions") -> DataFrame:
    return _conform(read_table(spark, base, name), POSITIONS_SCHEMA)
