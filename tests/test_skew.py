"""Large keys spread over many segments or buckets, with exactly the plain result."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import asof
from tidemark.operators.asof import point_in_time_join
from tidemark.operators.sequence import NEXT, PREV, SEG, Segments, with_neighbors

def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_neighbors_match_plain_window_on_random_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice([1, 1, 1, 1, 2, 2, 3, None])          # key 1 is hot; NULL keys group
        pos = rng.choice([None] + list(range(40)))              # NULL positions sort last
        rows.append((key, pos, i, f"v{i}"))
    df = spark.createDataFrame(rows, "k bigint, pos bigint, tie bigint, v string")
    got = with_neighbors(df, ["k"], ["pos", "tie"], ["v"], prev=True, next_=True)
    w = Window.partitionBy("k").orderBy(F.col("pos").asc_nulls_last(), F.col("tie").asc_nulls_last())
    want = df.withColumn(PREV, F.lag(F.struct("v")).over(w)).withColumn(
        NEXT, F.lead(F.struct("v")).over(w))
    assert rows_of(got.select("k", "tie", f"{PREV}.v", f"{NEXT}.v")) == \
        rows_of(want.select("k", "tie", f"{PREV}.v", f"{NEXT}.v"))


def test_point_in_time_join_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(asof, "PER_BUCKET", 4)
    rng = random.Random(11)
    t0 = dt.datetime(2026, 1, 1)
    versions = []
    for key in (1, 2, 3):
        n = 60 if key == 1 else 3
        for j in range(n):
            start = t0 + dt.timedelta(hours=rng.randint(0, 500))
            end = rng.choice([None, start + dt.timedelta(hours=rng.randint(-20, 80))])
            versions.append((key, f"sk{key}-{j}", start, end))
    versions.append((4, "sk-null-start", None, t0))
    facts = [(i, rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
              rng.choice([None, t0 + dt.timedelta(hours=rng.randint(-10, 600))])) for i in range(400)]
    vdf = spark.createDataFrame(versions, "key bigint, sk string, valid_from timestamp, valid_to timestamp")
    fdf = spark.createDataFrame(facts, "fid bigint, fkey bigint, ts timestamp")
    got = point_in_time_join(fdf, vdf, "fkey", "key", "ts", ["sk"])
    expected = Counter()
    for fid, fkey, t in facts:
        hits = [sk for k, sk, vf, vt in versions
                if fkey is not None and k == fkey and t is not None and vf is not None
                and vf <= t and (vt is None or t < vt)]
        for sk in hits or [None]:
            expected[(fid, fkey, t, sk)] += 1
    assert rows_of(got) == expected


def test_an_early_outlier_does_not_unbalance_a_large_key(spark):
    rows = [(1, 0)] + [(1, 10**12 + i) for i in range(9999)]
    df = spark.createDataFrame(rows, "k bigint, pos bigint")
    sizes = [r["count"] for r in Segments(["k"], ["pos"]).tag(df).groupBy(SEG).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 10_000 / 8
