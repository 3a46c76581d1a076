"""Validate and decode change records into raw-log rows.

A record is the broker's (topic, partition, offset, key, value). The key is JSON
``{"schema": ..., "payload": {"id": N}}``; the value is the change envelope
``{"schema": ..., "payload": {"before", "after", "source", "op", "ts_us", ...}}`` or
NULL for a tombstone. Validation and decoding are one projection of built-in
expressions: each JSON text is parsed once into a VARIANT and then navigated, so
the whole job stays inside whole-stage code generation with no Python per row.

Rejection rules, first failure wins:

1. ``missing_coordinates``: topic, partition or offset is NULL.
2. ``bad_key``: a non-NULL key that is not JSON, not an object, lacks ``payload``,
   or whose ``payload`` is not an object (tombstones included).
3. ``bad_value``: a non-NULL value failing the same tests (the text ``null`` is
   an error, not a tombstone).
4. ``bad_op``: ``payload.op`` is not one of ``c``, ``u``, ``d``, ``r``.
5. ``bad_source``: ``payload.source`` is not an object.
6. ``bad_source_ts``: ``payload.source.ts_us`` is present, non-null and not a JSON
   integer, or lies outside the years 1 to 9999; 7. ``bad_processed_ts``: the same for ``payload.ts_us``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.spec import DECODED_SCHEMA, OPS

_REASON = "reason"


def _with_parsed(records: DataFrame) -> DataFrame:
    """Add the parsed key and value payloads (VARIANT) to each record.

    The parse sits in a generator (``inline`` of a one-element array) so that
    the optimizer cannot copy it into pushed-down filters: every JSON text is
    parsed exactly once.
    """
    key_payload = J.get(J.parse(F.col("key").cast("string")), "$.payload")
    value_payload = J.get(J.parse(F.col("value").cast("string")), "$.payload")
    parsed = F.inline(F.array(F.struct(key_payload.alias("_kp"), value_payload.alias("_vp"))))
    return records.select("*", parsed)


def _reason() -> Column:
    kp, vp = F.col("_kp"), F.col("_vp")
    op = J.get_as(vp, "$.op", "string")
    text = F.col("value").cast("string")
    op_ok = F.coalesce(op.isin(*OPS), F.lit(False))
    return (
        F.when(F.col("topic").isNull() | F.col("partition").isNull() | F.col("offset").isNull(),
               F.lit("missing_coordinates"))
        .when(F.col("key").isNotNull() & ~J.is_object(kp), F.lit("bad_key"))
        .when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(~J.is_object(vp), F.lit("bad_value"))
        .when(~op_ok, F.lit("bad_op"))
        .when(~J.is_object(J.get(vp, "$.source")), F.lit("bad_source"))
        .when(~J.is_instant_or_null(J.get(vp, "$.source.ts_us"), text, "$.payload.source.ts_us"),
              F.lit("bad_source_ts"))
        .when(~J.is_instant_or_null(J.get(vp, "$.ts_us"), text, "$.payload.ts_us"),
              F.lit("bad_processed_ts"))
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Records with their parsed payloads and ``reason`` (NULL when valid)."""
    return _with_parsed(records).withColumn(_REASON, _reason())


def invalid_changes(records: DataFrame) -> DataFrame:
    """Records the decoder rejects, with the first rule each one breaks."""
    return (classify_records(records)
            .where(F.col(_REASON).isNotNull())
            .select("topic", "partition", "offset", "key", "value", _REASON))


def _decoded_columns() -> list[Column]:
    vp = F.col("_vp")
    tomb = F.col("value").isNull()

    def from_value(c: Column) -> Column:
        return F.when(~tomb, c)

    return [
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        J.to_text(F.col("_kp")).alias("event_key"),
        from_value(F.col("value").cast("string")).alias("event_payload"),
        from_value(J.get_as(vp, "$.op", "string")).alias("op"),
        tomb.alias("is_tombstone"),
        from_value(J.get_as(vp, "$.source.db", "string")).alias("source_db"),
        from_value(J.get_as(vp, "$.source.schema", "string")).alias("source_schema"),
        from_value(J.get_as(vp, "$.source.table", "string")).alias("source_table"),
        from_value(J.get_as(vp, "$.source.lsn", "bigint")).alias("source_lsn"),
        from_value(J.get_as(vp, "$.source.txId", "bigint")).alias("source_tx_id"),
        from_value(F.timestamp_micros(J.get_as(vp, "$.source.ts_us", "bigint"))).alias("source_ts"),
        from_value(F.timestamp_micros(J.get_as(vp, "$.ts_us", "bigint"))).alias("processed_ts"),
    ]


def decode_classified(classified: DataFrame) -> DataFrame:
    """Decode the valid rows of :func:`classify_records` output."""
    out = classified.where(F.col(_REASON).isNull()).select(*_decoded_columns())
    return out.select([F.col(f.name).cast(f.dataType) for f in DECODED_SCHEMA.fields])


def decode_changes(records: DataFrame) -> DataFrame:
    """Every valid record decoded into the fourteen raw-log fields (no ``ingested_at``)."""
    return decode_classified(classify_records(records))


def decode_keys(records: DataFrame) -> DataFrame:
    """Keep only the key's payload object as JSON text; a NULL key stays NULL.

    Only the coordinate and key rules apply here: rows with missing coordinates
    or a malformed key are left out.
    """
    kp = J.get(J.parse(F.col("key").cast("string")), "$.payload")
    parsed = records.select("topic", "partition", "offset", "key",
                            F.inline(F.array(F.struct(kp.alias("_kp")))))
    ok = (F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
          & (F.col("key").isNull() | J.is_object(F.col("_kp"))))
    return parsed.where(ok).select("topic", "partition", "offset",
                                   J.to_text(F.col("_kp")).alias("event_key"))
