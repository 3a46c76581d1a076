"""Strict ingest: a partition stops before its first invalid record.

The other way to deal with bad records, ``ingest``, sets them aside and goes on. Here
nothing behind a bad record is read until the record is mended, so the log never has a
gap that somebody fills later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.decode import classify_records, decode_classified
from tidemark.operators.sink import start_positions
from tidemark.session import new_work_dir
from tidemark.spec import INGEST_GROUP
from tidemark.streaming.ingest import IngestPaths, append_new, read_raw_log

PARTITION = ["topic", "partition"]


class InvalidRecordError(RuntimeError):
    """Raised when partitions stopped before an invalid record."""


def ingest_until_invalid(records: DataFrame, positions: DataFrame, paths: IngestPaths, group_id: str = INGEST_GROUP,
                         on_stop: str = "fail") -> DataFrame:
    """Append the valid ``records`` before each partition's first invalid one to the raw log
    at ``paths.raw``, then save the positions reached at ``paths.positions``.

    Reading starts at the group's saved ``positions``, else at the earliest record. An
    offset is invalid if any copy of its record is. Returns one row a partition: where it
    started and will go on, the broken rule that stopped it, how many records were appended
    and how many are held back. With ``on_stop="fail"``, stopped partitions raise
    :class:`InvalidRecordError` once all this is saved."""
    if on_stop not in ("fail", "report"):
        raise ValueError("on_stop must be 'fail' or 'report'")
    spark, work = records.sparkSession, new_work_dir(records.sparkSession, "strict-ingest")
    placed = records.dropna(subset=[*PARTITION, "offset"])
    starts = start_positions(placed, positions, group_id).select(*PARTITION, "start_offset")
    starts.write.parquet(f"{work}/starts")
    starts = spark.read.schema(starts.schema).parquet(f"{work}/starts")             # one row a partition
    ahead = placed.join(F.broadcast(starts), PARTITION).where("offset >= start_offset")
    stops = (classify_records(ahead).where("reason is not null").groupBy(*PARTITION)
             .agg(F.min(F.struct("offset", "reason")).alias("stop")))
    stops.write.parquet(f"{work}/stops")
    stops = spark.read.schema(stops.schema).parquet(f"{work}/stops")
    valid = (ahead.join(F.broadcast(stops), PARTITION, "left").where("stop is null or offset < stop.offset"))
    stored = read_raw_log(spark, paths.raw)
    here = lambda log: log.groupBy(F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition")).count()
    here(stored).write.parquet(f"{work}/before")
    append_new(decode_classified(classify_records(valid.select(*records.columns))), paths.raw)
    before = spark.read.parquet(f"{work}/before").withColumnRenamed("count", "before")
    after = here(read_raw_log(spark, paths.raw)).withColumnRenamed("count", "after")

    read = ahead.join(F.broadcast(stops), PARTITION, "left").groupBy(*PARTITION).agg(
        F.first("stop").alias("stop"), (F.max("offset") + 1).alias("end"),
        F.count_distinct(F.when(F.col("offset") >= F.col("stop.offset"), F.col("offset"))).alias("held_back"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    report = (starts.join(read, PARTITION, "left").join(before, PARTITION, "left").join(after, PARTITION, "left")
              .select(*PARTITION, "start_offset", F.coalesce("stop.offset", "end", "start_offset").alias("next_offset"),
                      F.col("stop.reason").alias("reason"), (count("after") - count("before")).alias("appended"),
                      count("held_back").alias("held_back")))
    report.write.parquet(f"{work}/report")
    report = spark.read.schema(report.schema).parquet(f"{work}/report")
    # Positions are saved only after the write above succeeded.
    (report.select(F.lit(group_id).alias("group_id"), *PARTITION, "next_offset", F.current_timestamp().alias("committed_at"))
     .write.mode("append").parquet(paths.positions))
    stopped = report.where("reason is not null").orderBy(*PARTITION).collect() if on_stop == "fail" else []
    if stopped:                                                                     # one row a partition
        raise InvalidRecordError("stopped before invalid records: " + ", ".join(
            f"{r['topic']}-{r['partition']} at {r['next_offset']} ({r['reason']})" for r in stopped))
    return report
