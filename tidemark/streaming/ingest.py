"""Stream change records into the raw log exactly once per coordinate.

The job reads change records as a stream (Kafka in production, a file source
with the same columns offline) and, per micro-batch (``foreachBatch``):

1. skips records below the position that the consumer group had saved when this
   checkpoint was first used (file source only; with Kafka the saved positions become
   ``startingOffsets``);
2. validates each record; invalid ones go to a quarantine table with the first
   rule they break, so one bad record does not stall its partition;
3. decodes the valid ones and appends only coordinates the raw log does not
   hold yet (the first write of a coordinate wins);
4. only then saves the new positions.

Delivery is at least once and the sink is idempotent: if a batch fails after
step 3, Spark re-runs the same batch on restart, the append skips what is
already stored, and the per-batch quarantine and position folders are
overwritten rather than appended. Stopping at any point and restarting, or
replaying from the earliest offset with a fresh checkpoint, gives the same raw
log.

The raw log is Parquet partitioned by ``kafka_topic``, so the duplicate probe of
a batch reads only its topics. The quarantine and the positions store have one folder
for each run (checkpoint) and batch; the current position is the greatest saved offset.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.decode import classify_records, decode_classified
from tidemark.operators.sink import new_rows, offset_window
from tidemark.spec import INGEST_GROUP, POSITIONS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, RECORD_SCHEMA
from tidemark.streaming.raw_log import RawLog


@dataclass(frozen=True)
class IngestPaths:
    """Where the job keeps its tables; all must be on storage every executor reaches."""

    raw: str            # the raw log (Parquet, partitioned by kafka_topic)
    positions: str      # saved positions, one folder per batch
    quarantine: str     # rejected records with their reason, one folder per batch
    checkpoint: str     # the streaming query's checkpoint


# --- sources --------------------------------------------------------------

def file_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change records from Parquet files (a folder or glob) as a stream."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_starting_offsets(positions: DataFrame, group_id: str,
                           partitions: dict[str, list[int]]) -> str:
    """``startingOffsets`` JSON for the Kafka source from saved positions.

    ``partitions`` names every partition of each topic, as the source demands. Those
    without a saved position start at the earliest offset (-2). The positions are
    collected to the driver: one row per topic partition.
    """
    rows = current_positions(positions, group_id).where(F.col("topic").isin(list(partitions))).collect()
    saved = {(r["topic"], r["partition"]): int(r["next_offset"]) for r in rows}
    return json.dumps({t: {str(p): saved.get((t, p), -2) for p in own} for t, own in partitions.items()})


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                  starting_offsets: str = "earliest", max_offsets_per_trigger: int = 5_000_000) -> DataFrame:
    """Change records from Kafka (needs the Kafka source package on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
            .option("failOnDataLoss", "true")
            .load()
            .select("topic", "partition", "offset", "key", "value", "timestamp"))


def resume_from_kafka(spark: SparkSession, bootstrap_servers: str, partitions: dict[str, list[int]],
                      paths: IngestPaths, group_id: str = INGEST_GROUP, **options) -> StreamingQuery:
    """Start the ingest where the group's saved positions end, in every partition."""
    start = "earliest"
    if _has_data(spark, paths.positions):
        start = kafka_starting_offsets(read_positions_log(spark, paths.positions), group_id, partitions)
    records = kafka_records(spark, bootstrap_servers, list(partitions), start)
    return start_ingest(records, paths, group_id, resume=False, **options)


def ingest_from(spark: SparkSession, bootstrap_servers: str, starts: DataFrame, paths: IngestPaths,
                group_id: str = INGEST_GROUP, **options) -> StreamingQuery:
    """Start the ingest from ``start_positions``, which name every partition of the topics."""
    offsets: dict[str, dict[str, int]] = {}
    for r in starts.select("topic", "partition", "start_offset").collect():        # one row a partition
        offsets.setdefault(r["topic"], {})[str(r["partition"])] = -2 if r["start_offset"] is None else r["start_offset"]
    records = kafka_records(spark, bootstrap_servers, list(offsets), json.dumps(offsets))
    return start_ingest(records, paths, group_id, resume=False, **options)


# --- tables ------------------------------------------------------------------

def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw log at ``path``: a plain folder of Parquet files, or one with versions."""
    log = RawLog(spark, path)
    if log.exists():
        return log.read()
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def write_raw_log(df: DataFrame, path: str, mode: str = "append") -> None:
    log = RawLog(df.sparkSession, path)
    if log.exists():
        return log.append(df)
    df.select(*RAW_COLUMNS).write.mode(mode).partitionBy("kafka_topic").parquet(path)


def read_positions_log(spark: SparkSession, path: str) -> DataFrame:
    """All saved positions (the per-batch folder name is not a column)."""
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in POSITIONS_SCHEMA.fields])


def current_positions(positions: DataFrame, group_id: str) -> DataFrame:
    """``topic, partition, next_offset``: the greatest saved position of the group."""
    return (positions.where(F.col("group_id") == F.lit(group_id))
            .groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")))


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def append_new(decoded: DataFrame, path: str, earlier: DataFrame | None = None,
               window: list[tuple[str, int, int]] | None = None) -> DataFrame:
    """Append the decoded records whose coordinates neither the raw log at ``path`` nor
    ``earlier`` holds, and return the rows of the log that ``earlier`` doesn't have.

    Running it again adds nothing."""
    spark = decoded.sparkSession
    window = offset_window(decoded) if window is None else window
    fresh = new_rows(decoded, earlier, window) if earlier is not None else decoded
    if _has_data(spark, path):
        fresh = new_rows(fresh, read_raw_log(spark, path), window)
    write_raw_log(fresh.withColumn("ingested_at", F.current_timestamp()), path)
    return read_raw_log(spark, path)


# --- the batch step ------------------------------------------------------------

def _run_start(spark: SparkSession, paths: IngestPaths, group_id: str) -> tuple[str, DataFrame]:
    """The run that belongs to the checkpoint, and the positions it started from.

    Both are stored beside the checkpoint when it is first used. Positions saved later
    filter nothing, so a record that arrives late or a batch that runs again is whole."""
    path = f"{paths.checkpoint.rstrip('/')}-start"
    if not _has_data(spark, f"{path}/_SUCCESS"):
        run = spark.createDataFrame([(uuid.uuid4().hex[:12],)], "run string")
        saved = (current_positions(read_positions_log(spark, paths.positions), group_id)
                 if _has_data(spark, paths.positions)
                 else spark.createDataFrame([], "topic string, partition int, next_offset bigint"))
        run.join(saved, F.lit(True), "left").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.first()["run"], stored.where("topic is not null").drop("run")


def ingest_batch(batch: DataFrame, epoch_id: int, paths: IngestPaths, group_id: str,
                 resume: bool = True) -> None:
    """Process one micro-batch: quarantine, idempotent append, then positions."""
    spark = batch.sparkSession
    run, start = _run_start(spark, paths, group_id)
    folder = f"batch={run}-{epoch_id}"
    if resume:
        batch = (batch.join(F.broadcast(start), ["topic", "partition"], "left")      # one row a partition
                 .where(F.col("next_offset").isNull() | F.col("offset").isNull()
                        | (F.col("offset") >= F.col("next_offset"))).drop("next_offset"))
    classified = classify_records(batch).persist()
    try:
        rejected = (classified.where(F.col("reason").isNotNull())
                    .select("topic", "partition", "offset", "key", "value", "reason",
                            F.lit(epoch_id).cast("long").alias("batch_id")))
        rejected.write.mode("overwrite").parquet(f"{paths.quarantine}/{folder}")

        window = offset_window(classified, "topic", "offset")
        if window:
            append_new(decode_classified(classified), paths.raw, window=window)

        # Positions are saved only after the write above succeeded.
        read_to = (classified.where(F.col("topic").isNotNull() & F.col("partition").isNotNull()
                                    & F.col("offset").isNotNull())
                   .groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
                   .select(F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset",
                           F.current_timestamp().alias("committed_at")))
        read_to.write.mode("overwrite").parquet(f"{paths.positions}/{folder}")
    finally:
        classified.unpersist()


def start_ingest(records: DataFrame, paths: IngestPaths, group_id: str = INGEST_GROUP,
                 resume: bool = True, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream. ``available_now`` drains what exists, then stops."""
    _run_start(records.sparkSession, paths, group_id)
    writer = (records.writeStream
              .foreachBatch(lambda df, eid: ingest_batch(df, eid, paths, group_id, resume))
              .option("checkpointLocation", paths.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(records: DataFrame, paths: IngestPaths, group_id: str = INGEST_GROUP,
               resume: bool = True) -> DataFrame:
    """Drain the stream into the raw log and return the raw log."""
    q = start_ingest(records, paths, group_id, resume, available_now=True)
    q.awaitTermination()
    return read_raw_log(records.sparkSession, paths.raw)


def quarantined(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Every rejected record so far, with its reason and batch."""
    return spark.read.parquet(paths.quarantine).select(
        "topic", "partition", "offset", "key", "value", "reason", "batch_id")
