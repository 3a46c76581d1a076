"""Generic data-quality checks: each returns the violating rows; empty passes.

Column checks (not-null, unique, accepted values, relationships) are declared per
model and evaluated in one scan per model: a single aggregation computes every
tested column's count, instead of one job per declaration.

History checks work on any type-2 table with ``valid_from``/``valid_to``/``is_current``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """``model, column, nulls`` for every tested column holding NULLs (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    long = counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column, nulls)")
    return (long.where(F.col("nulls") > 0)
            .select(F.lit(model).alias("model"), "column", F.col("nulls").cast("bigint")))


def repeated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """``model, column, value, occurrences`` for non-NULL values occurring more than once."""
    c = F.col(column)
    text = F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[column] == "date" else c.cast("string")
    return (df.where(c.isNotNull()).groupBy(text.alias("value")).count()
            .where(F.col("count") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column"), "value",
                    F.col("count").alias("occurrences")))


def is_unexpected(column: str, allowed: Sequence) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(list(allowed))


def unexpected_values(df: DataFrame, model: str, column: str, allowed: Sequence) -> DataFrame:
    """``model, column, value, occurrences`` for non-NULL values outside ``allowed``."""
    return (df.where(is_unexpected(column, allowed))
            .groupBy(F.col(column).cast("string").alias("value")).count()
            .select(F.lit(model).alias("model"), F.lit(column).alias("column"), "value",
                    F.col("count").alias("occurrences")))


def missing_parents(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """``value, rows``: non-NULL child keys with no parent row, and how many child rows hold each."""
    keys = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).count()
    parents = parent.select(F.col(field).alias("_k")).where(F.col("_k").isNotNull())
    return (keys.join(parents, "_k", "left_anti")
            .select(F.col("_k").cast("string").alias("value"), F.col("count").alias("rows")))


# --- history checks -------------------------------------------------------

def version_start_repeats(dim: DataFrame, key: str) -> DataFrame:
    """``id, valid_from, versions``: two versions of a key starting at the same instant."""
    return (dim.groupBy(F.col(key).alias("id"), "valid_from").count()
            .where(F.col("count") > 1).withColumnRenamed("count", "versions"))


def current_version_counts(dim: DataFrame, key: str) -> DataFrame:
    """``id, versions, current_versions`` per key."""
    return dim.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("current_versions"))


def not_one_current(dim: DataFrame, key: str) -> DataFrame:
    """``id, current_versions``: keys without exactly one current version."""
    return (current_version_counts(dim, key).where(F.col("current_versions") != 1)
            .select("id", "current_versions"))


def is_flag_mismatch() -> Column:
    return F.col("is_current") == F.col("valid_to").isNotNull()


def current_flag_mismatch(dim: DataFrame, key: str, sk: str) -> DataFrame:
    """``id, sk, is_current, valid_to`` where the flag disagrees with an open interval."""
    return dim.where(is_flag_mismatch()).select(F.col(key).alias("id"), F.col(sk).alias("sk"),
                                                "is_current", "valid_to")


def not_contiguous(dim: DataFrame, key: str, sk: str) -> DataFrame:
    """``id, sk, valid_from, valid_to, next_valid_from``: versions whose end differs,
    NULL-safely, from the start of the next version.

    Versions are ordered by ``valid_from``, then ``valid_to``, NULLs last in both."""
    from tidemark.operators.sequence import NEXT, with_neighbors
    df = dim.select(F.col(key).alias("id"), F.col(sk).alias("sk"), "valid_from", "valid_to")
    df = with_neighbors(df, ["id"], ["valid_from", "valid_to", "sk"], ["valid_from"], prev=False, next_=True)
    nxt = F.col(f"{NEXT}.valid_from")
    return (df.where(~F.col("valid_to").eqNullSafe(nxt))
            .select("id", "sk", "valid_from", "valid_to", nxt.alias("next_valid_from")))


def is_non_positive() -> Column:
    return F.col("valid_to") <= F.col("valid_from")


def non_positive_interval(dim: DataFrame, key: str, sk: str) -> DataFrame:
    """``id, sk, valid_from, valid_to`` with ``valid_to <= valid_from``."""
    return dim.where(is_non_positive()).select(F.col(key).alias("id"), F.col(sk).alias("sk"), "valid_from", "valid_to")


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Days whose next day in the calendar is not one day later.

    The calendar's size is fixed by its bounds, so an unpartitioned window is fine.
    """
    w = Window.orderBy("date")
    nxt = F.lead("date").over(w)
    return (calendar.select("date", nxt.alias("next_date"))
            .where(F.col("next_date").isNotNull() & (F.col("next_date") != F.date_add("date", 1))))
