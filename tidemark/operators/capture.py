"""Change capture from table dumps.

``snapshot_to_changes`` turns one dump into snapshot-read records (``op = 'r'``),
the way a connector's initial snapshot does. ``diff_to_changes`` compares two dumps
per table and id and derives creates, updates and deletes (each delete followed
by a tombstone). Unlike log-based capture, a diff misses changes that cancel out
between the two dumps.

Both emit row images in the connector's wire format (ids as numbers, money as
two-decimal strings, timestamps as microsecond ISO-8601 UTC text), and
:func:`to_records` wraps them in full key and value envelopes that the decoder
reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.wire import row_image
from tidemark.spec import EntitySpec


def _source_columns(spec: EntitySpec) -> list[tuple[str, T.DataType]]:
    return [("id", T.LongType())] + [(f.name, f.dtype) for f in spec.fields]


def dump_image(spec: EntitySpec, prefix: str = "") -> Column:
    """JSON row image of a dump row (all source columns, NULL fields kept)."""
    return row_image({name: (F.col(f"{prefix}{name}"), dtype)
                      for name, dtype in _source_columns(spec)})


def dump_of(dump: DataFrame, on_date: str) -> DataFrame:
    """Rows of the dump taken on ``on_date`` (UTC date of ``dump_at``)."""
    return dump.where(F.to_date("dump_at") == F.to_date(F.lit(on_date)))


def snapshot_to_changes(dump: DataFrame, spec: EntitySpec, on_date: str, lsn: int,
                        ts: str) -> DataFrame:
    """One ``r`` record per dump row: ``topic, id, op, before, after, source_lsn, source_ts``."""
    rows = dump_of(dump, on_date)
    return rows.select(
        F.lit(spec.topic).alias("topic"), F.col("id").cast("bigint").alias("id"),
        F.lit("r").alias("op"), F.lit(None).cast("string").alias("before"),
        dump_image(spec).alias("after"), F.lit(lsn).cast("bigint").alias("source_lsn"),
        F.lit(ts).cast("timestamp").alias("source_ts"))


def diff_to_changes(dump: DataFrame, spec: EntitySpec, old_date: str, new_date: str) -> DataFrame:
    """``topic, id, op, is_tombstone, before, after`` from comparing two dumps.

    Both dumps are read in one scan and meet in an aggregate by id. Source columns are
    compared NULL-safely; copies of a row count once.
    """
    columns = F.struct(*[name for name, _ in _source_columns(spec)])
    day = F.to_date("dump_at")
    side = lambda date: F.max(F.when(day == F.to_date(F.lit(date)), columns))
    both = (dump.where(day.isin(*[F.to_date(F.lit(d)) for d in (old_date, new_date)]) & F.col("id").isNotNull())
            .groupBy("id").agg(side(old_date).alias("o"), side(new_date).alias("n")))
    op = (F.when(F.col("o").isNull(), F.lit("c")).when(F.col("n").isNull(), F.lit("d"))
          .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("u")))

    def change(op: Column, tombstone: bool, before: Column, after: Column) -> Column:
        return F.struct(op.cast("string").alias("op"), F.lit(tombstone).alias("is_tombstone"),
                        before.cast("string").alias("before"), after.cast("string").alias("after"))

    none = F.lit(None)
    made = change(F.col("_op"), False, F.when(F.col("_op") != "c", dump_image(spec, "o.")),
                  F.when(F.col("_op") != "d", dump_image(spec, "n.")))
    # Each delete is followed by a tombstone: a second row with no operation or images.
    rows = F.when(F.col("_op") == "d", F.array(made, change(none, True, none, none))).otherwise(F.array(made))
    return (both.withColumn("_op", op).where("_op is not null")
            .select(F.lit(spec.topic).alias("topic"), F.col("id").cast("bigint").alias("id"), F.inline(rows)))


def to_records(changes: DataFrame, spec: EntitySpec, partitions: int = 4,
               lsn: Column | None = None, ts: Column | None = None,
               tx_id: Column | None = None, snapshot: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Wrap derived changes in wire envelopes: ``topic, partition, key, value``.

    The partition is the id modulo ``partitions`` (the connector's key hashing is
    not reproduced); offsets are assigned by whatever appends the records. The columns
    ``extra`` are kept for that.
    """
    lsn = F.col("source_lsn") if lsn is None else lsn
    ts = F.col("source_ts") if ts is None else ts
    ts_us = F.unix_micros(ts)
    key = F.to_json(F.struct(F.struct(F.col("id").alias("id")).alias("payload")))
    source = F.struct(
        F.lit(spec.prefix).alias("name"), F.lit("true" if snapshot else "false").alias("snapshot"),
        F.lit(spec.prefix).alias("db"), F.lit(spec.schema).alias("schema"),
        F.lit(spec.name).alias("table"), ts_us.alias("ts_us"),
        (tx_id if tx_id is not None else F.lit(None).cast("bigint")).alias("txId"),
        lsn.alias("lsn"))
    body = F.struct(F.col("op"), source.alias("source"), ts_us.alias("ts_us"))
    body_json = F.to_json(body, {"ignoreNullFields": "false"})
    # Images are already JSON text; splice them in instead of re-encoding them.
    value = F.concat(
        F.lit('{"schema":null,"payload":{"before":'), F.coalesce(F.col("before"), F.lit("null")),
        F.lit(',"after":'), F.coalesce(F.col("after"), F.lit("null")), F.lit(","),
        F.expr("substr(_body, 2)"), F.lit("}"))
    tomb = F.col("is_tombstone") if "is_tombstone" in changes.columns else F.lit(False)
    return (changes.withColumn("_body", body_json)
            .select(F.col("topic"), F.pmod(F.col("id"), F.lit(partitions)).cast("int").alias("partition"),
                    F.encode(key, "UTF-8").alias("key"),
                    F.when(~tomb, F.encode(value, "UTF-8")).alias("value"),
                    F.col("id"), tomb.alias("_tomb"), *extra))


def with_offsets(records: DataFrame, offset: Column) -> DataFrame:
    """Attach broker-style coordinates: ``offset`` must be unique and increasing
    within each partition (gaps are allowed, as after log compaction)."""
    return records.withColumn("offset", offset.cast("bigint")) \
        .withColumn("timestamp", F.current_timestamp()) \
        .select("topic", "partition", "offset", "key", "value", "timestamp")


def write_records(records: DataFrame, path: str) -> str:
    """Write wire records (``topic, partition, offset, key, value, timestamp``) as
    a Parquet record table that the ingest stream reads."""
    records.write.mode("errorifexists").parquet(path)
    return path
