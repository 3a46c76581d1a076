"""Top-1 per key as an aggregation.

"The latest event per key" is written as ``max(struct(order..., payload...))``
grouped by the key rather than as a ranking window. An aggregate combines
partially on the map side before the shuffle, so a hot key that holds a large
share of all rows is reduced to one row per map task instead of landing whole in
one reducer, which a ``row_number`` window would require.

Ordering is the struct's field order: ``max`` compares field by field. Ties on the
ordering fields fall through to the payload fields, so the result is the same on
every run and for any input order or repetition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIN = "_top"
_ORD = "_ord"


def log_position() -> Column:
    """Log order, greatest last: source LSN (NULL counted greatest), then offset,
    then partition. Neither clock (source, connector, load) takes part."""
    return F.struct(
        F.col("source_lsn").isNull().alias("lsn_null"),
        F.col("source_lsn").alias("lsn"),
        F.col("kafka_offset").alias("offset"),
        F.col("kafka_partition").alias("partition"),
    )


def top_one(df: DataFrame, keys: Sequence[str], order: Column,
            keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` group: the row with the greatest ``order`` value.

    ``order`` must be an orderable expression (typically a struct); NULL key
    values form their own group, as in SQL grouping.
    """
    keep = [c for c in (keep or df.columns) if c not in keys]
    best = F.max(F.struct(order.alias(_ORD), *[F.col(c) for c in keep])).alias(_WIN)
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"{_WIN}.{c}").alias(c) for c in keep])


def latest_state(events: DataFrame, key: str) -> DataFrame:
    """Latest state of every key, deleted keys included, chosen by log position.

    Columns are the winning event's, without ``op``.
    """
    cols = [c for c in events.columns if c != "op"]
    return top_one(events, [key], log_position(), keep=cols).select(*cols)


def collapse_transactions(events: DataFrame, key: str, tx: str = "source_tx_id") -> DataFrame:
    """Keep the last event of each key within each transaction (NULL ids form one
    group), so a row changed several times in one commit counts once."""
    return top_one(events, [key, tx], log_position()).select(*events.columns)
