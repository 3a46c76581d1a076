"""Lookups on the raw change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def record_id():
    """The id field of the record key, as bigint."""
    return F.get_json_object("event_key", "$.id").cast("bigint")


def find_events(raw: DataFrame, topic: str, id_: int, op: str, path: str, text: str) -> DataFrame:
    """Raw records of ``topic`` whose key id, operation and the JSON field at
    ``path`` (inside the envelope) match; the field compares exactly as text.

    Topic and operation are plain predicates pushed to the scan; JSON is only
    read for the rows that pass them.
    """
    df = raw.where((F.col("kafka_topic") == F.lit(topic)) & (F.col("op") == F.lit(op))
                   & ~F.col("is_tombstone"))
    df = df.where((record_id() == F.lit(id_)) &
                  (F.get_json_object("event_payload", path) == F.lit(text)))
    return df.select("kafka_topic", "kafka_partition", "kafka_offset", "source_lsn", "source_ts",
                     "event_payload")


def arrived(raw: DataFrame, ops: tuple[str, ...] = ("c", "r")) -> DataFrame:
    """``topic, id`` of every entity row that arrived as one of ``ops``."""
    return (raw.where(~F.col("is_tombstone") & F.col("op").isin(*ops))
            .select(F.col("kafka_topic").alias("topic"), record_id().alias("id")))


def missing_events(expected: DataFrame, raw: DataFrame) -> DataFrame:
    """Expected ``topic, id`` pairs (deduplicated) with no create or snapshot in the log.

    An anti-join: the arrived side is reduced to distinct pairs first, which
    combines map side.
    """
    exp = expected.select("topic", "id").distinct()
    got = arrived(raw).distinct()
    return exp.join(got, ["topic", "id"], "left_anti")


# Operations in the log that prove an expected change; a row that was deleted and
# created again also shows as changed.
PROOFS = {"c": ("c", "r"), "u": ("u", "c", "r"), "d": ("d",)}


def missing_changes(expected: DataFrame, raw: DataFrame, since: DataFrame) -> DataFrame:
    """Expected changes (``topic, id, op``) that the log doesn't hold yet.

    Only events later than ``since`` (``topic, since``, one row a topic) count."""
    got = (raw.where(~F.col("is_tombstone"))
           .join(F.broadcast(since.withColumnRenamed("topic", "_topic")),
                 (F.col("kafka_topic") == F.col("_topic")) & (F.col("source_ts") > F.col("since")))
           .select(F.col("kafka_topic").alias("topic"), record_id().alias("id"), F.col("op").alias("_op")).distinct())
    proven = F.array_compact(F.array(*[F.when(F.col("_op").isin(*ops), F.lit(op)) for op, ops in PROOFS.items()]))
    return (expected.select("topic", "id", "op").distinct()
            .join(got.select("topic", "id", F.explode(proven).alias("op")), ["topic", "id", "op"], "left_anti"))
