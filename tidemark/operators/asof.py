"""Point-in-time (as-of) left join of facts to type-2 dimension versions.

A fact row matches every version with the same key and
``valid_from <= ts < valid_to`` (a NULL ``valid_to`` is open). Deleted versions
match too, and overlapping versions repeat the fact; a fact with no match keeps
one row with NULL dimension columns.

Written as an equi-join on the key plus a range filter, a key with many versions
would compare each of its facts with each of its versions. So the time axis of every
key is cut at quantiles of its versions' start times, into buckets of about
``PER_BUCKET`` versions (a key with fewer has one bucket). Each fact falls into one
bucket; each version is copied to every bucket its interval touches. The join runs on
(key, bucket), which is exact, also for overlapping versions, and compares a fact only
with the versions around its time. A key has at most ``CUTS + 1`` buckets, which grow
once it has more versions than they hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_BUCKET = 64
CUTS = 255


def _bucket(micros: Column) -> Column:
    """Number of cuts at or before a time; 0 for a key without cuts."""
    return F.coalesce(F.size(F.filter("_cuts", lambda c: c <= micros)), F.lit(0))


def point_in_time_join(facts: DataFrame, dims: DataFrame, fact_key: str, dim_key: str,
                       ts: str, dim_cols: Sequence[str],
                       valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Left as-of join; returns the fact columns followed by ``dim_cols``.

    ``dim_cols`` must not clash with fact column names (alias them first).
    """
    dim_cols = list(dim_cols)
    start, end = F.col("_vf"), F.col("_vt")
    # Empty, inverted and NULL-start intervals can never match.
    d = (dims.select(F.col(dim_key).alias("_dk"), F.col(valid_from).alias("_vf"),
                     F.col(valid_to).alias("_vt"), *dim_cols)
         .where(start.isNotNull() & (end.isNull() | (end > start))))
    counts = (d.groupBy("_dk").agg(F.count("*").alias("_n")).where(F.col("_n") > PER_BUCKET))
    quantiles = F.percentile_approx(F.unix_micros("_vf"), [i / (CUTS + 1) for i in range(1, CUTS + 1)], 20_000)
    step = F.greatest(F.ceil(F.lit((CUTS + 1) * PER_BUCKET) / F.col("_n")), F.lit(1))
    cuts = (d.select("_dk", "_vf").join(counts, "_dk").groupBy("_dk", "_n").agg(quantiles.alias("_all"))
            .select("_dk", F.array_distinct(F.filter("_all", lambda _, i: (i + 1) % step == 0)).alias("_cuts")))

    f = (facts.join(cuts, F.col(fact_key) == F.col("_dk"), "left")
         .select(*facts.columns, _bucket(F.unix_micros(ts)).alias("_fb")))
    last = F.when(end.isNull(), F.coalesce(F.size("_cuts"), F.lit(0))).otherwise(_bucket(F.unix_micros("_vt") - 1))
    v = (d.join(cuts, "_dk", "left")
         .select("_dk", "_vf", "_vt", *dim_cols, F.explode(F.sequence(_bucket(F.unix_micros("_vf")), last)).alias("_db")))
    t = F.col(ts)
    same = (F.col(fact_key) == F.col("_dk")) & (F.col("_fb") == F.col("_db"))
    return (f.join(v, same & (t >= start) & (end.isNull() | (t < end)), "left")
            .select(*facts.columns, *dim_cols))
