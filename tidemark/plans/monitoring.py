"""Monitoring of capture and ingestion, computed from the raw log.

``changes_per_topic_day`` counts landed records per topic, operation and UTC day
of landing: a day without records for a busy topic, or a sudden jump, shows an
outage or a replay. ``capture_lag`` measures, per topic and UTC hour of commit,
how long the connector took to publish changes (``processed_ts - source_ts``):
the median and 95th percentile come from a mergeable quantile sketch, so a
busy hour never has to be held in one place; the maximum is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch (relative rank error about 1 / accuracy).
LAG_ACCURACY = 10_000


def changes_per_topic_day(raw: DataFrame) -> DataFrame:
    """``topic, day, op, records``; tombstones count under op ``tombstone``."""
    op = F.when(F.col("is_tombstone"), F.lit("tombstone")).otherwise(F.col("op"))
    return (raw.groupBy(F.col("kafka_topic").alias("topic"),
                        F.to_date("ingested_at").alias("day"), op.alias("op"))
            .agg(F.count(F.lit(1)).alias("records")))


def capture_lag(raw: DataFrame) -> DataFrame:
    """``topic, hour, changes, p50_seconds, p95_seconds, max_seconds`` over
    non-tombstone records with both timestamps."""
    lag_us = F.unix_micros("processed_ts") - F.unix_micros("source_ts")
    rows = raw.where(~F.col("is_tombstone") & F.col("source_ts").isNotNull()
                     & F.col("processed_ts").isNotNull()).select(
        F.col("kafka_topic").alias("topic"),
        F.date_trunc("hour", F.col("source_ts")).alias("hour"), lag_us.alias("lag_us"))
    q = F.percentile_approx("lag_us", [0.5, 0.95], LAG_ACCURACY)
    return (rows.groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("changes"), q.alias("_q"), F.max("lag_us").alias("_max"))
            .select("topic", "hour", "changes",
                    (F.col("_q")[0] / 1e6).alias("p50_seconds"),
                    (F.col("_q")[1] / 1e6).alias("p95_seconds"),
                    (F.col("_max") / 1e6).alias("max_seconds")))
