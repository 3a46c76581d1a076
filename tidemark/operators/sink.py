"""Idempotent append into the raw change log.

The raw log is unique on the record coordinates (topic, partition, offset): the
first write of a coordinate wins, later copies are skipped, and the payload is
never part of the identity. Parquet has no unique key, so the append is an
anti-join against the stored coordinates, limited to the batch's topics (the log
is partitioned by topic, so only those folders are read) and to the batch's
offset range per partition (pushed down as scan filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.spec import COORDINATES, RAW_COLUMNS


def first_per_coordinate(decoded: DataFrame) -> DataFrame:
    """One row per coordinate of a batch (copies are assumed identical; when they
    differ the kept one is deterministic: the greatest row)."""
    cols = [c for c in decoded.columns if c not in COORDINATES]
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_r")
    return decoded.groupBy(*COORDINATES).agg(best).select(
        *COORDINATES, *[F.col(f"_r.{c}").alias(c) for c in cols])


def offset_window(batch: DataFrame, topic: str = "kafka_topic",
                  offset: str = "kafka_offset") -> list[tuple[str, int, int]]:
    """``(topic, lowest offset, highest offset)`` per topic of a batch.

    The window only narrows the duplicate probe, so it may be computed over the
    undecoded records (a superset of the valid ones) without parsing any JSON.
    Collected to the driver: one row per topic, a number fixed by the source
    schema, not by the data volume.
    """
    rows = (batch.where(F.col(topic).isNotNull() & F.col(offset).isNotNull())
            .groupBy(F.col(topic).alias("t"))
            .agg(F.min(offset).alias("lo"), F.max(offset).alias("hi"))
            .collect())
    return [(r["t"], r["lo"], r["hi"]) for r in rows]


def stored_coordinates(raw: DataFrame, window: list[tuple[str, int, int]]) -> DataFrame:
    """Stored coordinates that can collide with a batch.

    The predicate is made of literals, so it prunes topic folders and skips
    Parquet row groups whose offsets lie outside the batch's range.
    """
    if not window:
        return raw.select(*COORDINATES).where(F.lit(False))
    cond = None
    for topic, lo, hi in window:
        c = (F.col("kafka_topic") == F.lit(topic)) & F.col("kafka_offset").between(lo, hi)
        cond = c if cond is None else cond | c
    return raw.where(cond).select(*COORDINATES)


def new_rows(decoded: DataFrame, raw: DataFrame,
             window: list[tuple[str, int, int]] | None = None) -> DataFrame:
    """Rows of a decoded batch whose coordinates are not stored yet, one per coordinate."""
    window = offset_window(decoded) if window is None else window
    firsts = first_per_coordinate(decoded)
    return firsts.join(stored_coordinates(raw, window), COORDINATES, "left_anti")


def ingest_outcomes(decoded: DataFrame, raw: DataFrame,
                    window: list[tuple[str, int, int]] | None = None) -> DataFrame:
    """Per topic: records inserted (first of a new coordinate) and skipped (stored
    already, or a repeat within the batch)."""
    per_topic = decoded.groupBy("kafka_topic").agg(F.count(F.lit(1)).alias("_rows"))
    inserted = new_rows(decoded, raw, window).groupBy("kafka_topic").agg(F.count(F.lit(1)).alias("_ins"))
    j = per_topic.join(inserted, "kafka_topic", "left")
    ins = F.coalesce(F.col("_ins"), F.lit(0)).cast("bigint")
    return j.select(F.col("kafka_topic").alias("topic"), ins.alias("inserted"),
                    (F.col("_rows") - ins).cast("bigint").alias("skipped"))


def ingest_progress(raw: DataFrame) -> DataFrame:
    """Next offset to read per topic and partition, as recorded by the log itself."""
    return raw.groupBy("kafka_topic", "kafka_partition").agg(
        (F.max("kafka_offset") + F.lit(1)).alias("next_offset"))


def restart_backlog(raw: DataFrame, positions: DataFrame, group_id: str) -> DataFrame:
    """Per landed partition: how many records a restart reads again because their
    position was never saved (negative when the position ran ahead of the log)."""
    landed = ingest_progress(raw).withColumnRenamed("next_offset", "landed_offset")
    saved = (positions.where(F.col("group_id") == F.lit(group_id))
             .groupBy(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"))
             .agg(F.max("next_offset").alias("saved_offset")))
    j = landed.join(saved, ["kafka_topic", "kafka_partition"], "left")
    return j.select("kafka_topic", "kafka_partition", "landed_offset", "saved_offset",
                    (F.col("landed_offset") - F.col("saved_offset")).alias("replayed"))


def start_positions(records: DataFrame, positions: DataFrame, group_id: str) -> DataFrame:
    """Where the group's ingest starts in every partition, and how many records it reads.

    That is the saved position, or the earliest record where none is saved or the
    saved one is older. One row per partition of either input."""
    saved = (positions.where(F.col("group_id") == F.lit(group_id))
             .groupBy("topic", "partition").agg(F.max("next_offset").alias("saved_offset")))
    offsets = records.select("topic", "partition", "offset").dropna().distinct()
    unread = F.col("saved_offset").isNull() | (F.col("offset") >= F.col("saved_offset"))
    return (saved.join(offsets, ["topic", "partition"], "full_outer")
            .groupBy("topic", "partition")
            .agg(F.max("saved_offset").alias("saved_offset"), F.min("offset").alias("earliest_offset"),
                 F.count(F.when(unread, F.col("offset"))).alias("to_read"))
            .select("topic", "partition", "saved_offset", "earliest_offset",
                    F.greatest("saved_offset", "earliest_offset").alias("start_offset"), "to_read"))


def replay_problems(before: DataFrame, after: DataFrame) -> DataFrame:
    """``kafka_topic, kafka_partition, kafka_offset, problem`` after a replay.

    ``changed``: a stored row with no identical row afterwards (all raw columns,
    NULLs equal; rows are compared by 128 bits of hash); ``repeated``: a coordinate held by more than one row afterwards.
    """
    sums = [F.xxhash64(*[F.col(c) for c in RAW_COLUMNS if c not in COORDINATES], F.lit(seed)) for seed in (0, 1)]
    short = lambda df: df.select(*COORDINATES, F.struct(*sums).alias("_sum"))
    stored = (short(after).groupBy(*COORDINATES)
              .agg(F.count("*").alias("_rows"), F.collect_set("_sum").alias("_sums")))
    repeated = stored.where("_rows > 1").select(*COORDINATES, F.lit("repeated").alias("problem"))
    changed = (short(before).join(stored, COORDINATES, "left")
               .where(~F.coalesce(F.array_contains("_sums", F.col("_sum")), F.lit(False)))
               .select(*COORDINATES, F.lit("changed").alias("problem")))
    return changed.unionByName(repeated).distinct()
