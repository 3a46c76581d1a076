"""Type-2 history (SCD2) from canonical change events.

Steps, per key:

1. Collapse each transaction to its last event, so A to B to A inside one commit
   adds no version and a create plus delete leaves one deleted version.
2. Order the kept events by log position (LSN ascending, NULL last, then offset)
   and keep the first event and every event whose tracked attributes or deletion
   flag differ, NULL-safely, from the previous event's. An update that touches
   only untracked columns (``updated_at``) opens no version.
3. ``valid_from`` is the row's ``created_at`` for snapshot reads (``op = 'r'``) and
   the commit time ``source_ts`` otherwise; ``valid_to`` is the next version's
   ``valid_from``; the last version is current.
4. The surrogate key is the MD5 of ``id|lsn`` (just ``id`` when the LSN is NULL).

Backdating every snapshot read to ``created_at`` can produce empty, inverted or
overlapping intervals when a second snapshot re-sends changed rows; the history
checks report those instead of hiding them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import collapse_transactions
from tidemark.operators.sequence import NEXT, PREV, Segments

LOG_ORDER = ["source_lsn", "kafka_offset", "kafka_partition"]


def surrogate_key(key: str, lsn: str = "source_lsn") -> Column:
    """Lowercase hex MD5 of ``id|lsn``; ``concat_ws`` skips a NULL LSN."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col(lsn).cast("string")))


def changed_versions(tagged: DataFrame, segments: Segments, tracked: list[str]) -> DataFrame:
    """Events that open a version: the key's first, and any whose tracked columns
    or ``is_deleted`` differ NULL-safely from the previous event's."""
    compared = [*tracked, "is_deleted"]
    with_prev = segments.neighbors(tagged, compared, prev=True)
    changed = F.col(PREV).isNull()
    for c in compared:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"{PREV}.{c}"))
    return with_prev.where(changed).drop(PREV)


def validity_intervals(versions: DataFrame, segments: Segments) -> DataFrame:
    """``valid_from``, ``valid_to`` (next version's start), ``is_current`` (no end) and
    ``next_lsn``, the next version's log position."""
    vf = F.when(F.col("op") == F.lit("r"), F.col("created_at")).otherwise(F.col("source_ts"))
    df = segments.neighbors(versions.withColumn("valid_from", vf), ["valid_from", "source_lsn"],
                            prev=False, next_=True)
    return (df.withColumn("valid_to", F.col(f"{NEXT}.valid_from"))
            .withColumn("is_current", F.col("valid_to").isNull())
            .withColumn("next_lsn", F.col(f"{NEXT}.source_lsn"))
            .drop(NEXT))


def event_columns(key: str, attributes: list[str]) -> list[str]:
    """What a history needs of each event."""
    return list(dict.fromkeys([key, *attributes, "created_at", "op", "is_deleted", "source_ts", "source_tx_id",
                               "source_lsn", "kafka_offset", "kafka_partition"]))


def version_rows(events: DataFrame, key: str, tracked: list[str], attributes: list[str]) -> DataFrame:
    """One row per version: the event that opened it, with its validity interval.

    Both ordered passes (change detection, then the next version's start) run on the
    same written segments of the collapsed events, so the change log is read once.
    """
    kept = collapse_transactions(events.select(*event_columns(key, attributes)), key)
    segments = Segments([key], LOG_ORDER)
    versions = changed_versions(segments.tag(kept), segments, tracked)
    return validity_intervals(versions, segments)


def as_dimension(versions: DataFrame, key: str, sk_name: str, attributes: list[str], created_name: str) -> DataFrame:
    """Versions with the columns of a type-2 dimension."""
    return versions.select(
        surrogate_key(key).alias(sk_name), key, *attributes,
        F.col("created_at").alias(created_name), "is_deleted", "valid_from", "valid_to",
        "is_current")


def scd2(events: DataFrame, key: str, tracked: list[str], sk_name: str,
         attributes: list[str], created_name: str) -> DataFrame:
    """Type-2 dimension from canonical events.

    Output: ``sk_name, key, attributes..., created_name, is_deleted, valid_from,
    valid_to, is_current`` with one row per version; deleted versions stay.
    """
    return as_dimension(version_rows(events, key, tracked, attributes), key, sk_name, attributes, created_name)
