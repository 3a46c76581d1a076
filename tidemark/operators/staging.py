"""Typed staging and canonical events.

``stage`` turns the raw log rows of one topic into typed columns: the id from the
record key, and every row-image field of ``before`` and ``after``. The envelope is
parsed once with ``from_json`` into string fields and then cast with ANSI casts,
so text that is not a number, or overflows, fails the job instead of silently
becoming NULL, and money with more than two decimals rounds half up.

``canonical_events`` keeps one row image per non-tombstone record: the ``before``
image for deletes (the last values), the ``after`` image otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import LINEAGE, EntitySpec


def _image_schema(spec: EntitySpec) -> T.StructType:
    fields = [T.StructField(f.name, T.StringType()) for f in spec.fields]
    image = T.StructType(fields)
    return T.StructType([T.StructField("payload", T.StructType([
        T.StructField("before", image), T.StructField("after", image)]))])


def stage(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """One typed row per raw record of ``spec``'s topic, tombstones included.

    The topic decides membership (not ``source_table``); the filter is a plain
    column predicate and reaches the Parquet scan before any JSON is parsed.
    """
    df = raw.where(F.col("kafka_topic") == F.lit(spec.topic))
    df = df.select(
        F.get_json_object("event_key", "$.id").cast("bigint").alias(spec.key),
        F.from_json("event_payload", _image_schema(spec)).alias("_env"),
        "op", "is_tombstone", *LINEAGE,
    )
    typed = []
    for side in ("before", "after"):
        for f in spec.fields:
            typed.append(F.col(f"_env.payload.{side}.{f.name}").cast(f.dtype).alias(f"{side}_{f.name}"))
    return df.select(spec.key, *typed, "op", "is_tombstone", *LINEAGE)


def canonical_events(staged: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row image per non-tombstone record, with ``is_deleted = (op = 'd')``.

    Repeated events at different offsets stay separate rows; a NULL ``op`` takes
    the after image and leaves ``is_deleted`` NULL.
    """
    is_delete = F.col("op") == F.lit("d")
    attrs = [F.when(is_delete, F.col(f"before_{n}")).otherwise(F.col(f"after_{n}")).alias(n)
             for n in spec.attribute_names]
    return (staged.where(~F.col("is_tombstone"))
            .select(spec.key, *attrs, "op", is_delete.alias("is_deleted"), *LINEAGE))
