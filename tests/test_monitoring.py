"""Capture-lag figures agree with a brute-force computation on the same rows."""

from __future__ import annotations

import numpy as np

from tidemark.plans import queries


def test_capture_lag_against_numpy(spark, sf_dir):
    got = {(r["topic"], r["hour"]): r for r in queries.capture_lag(spark, sf_dir).collect()}
    raw = spark.read.parquet(f"{sf_dir}/raw_changes.parquet").where(
        "not is_tombstone and source_ts is not null and processed_ts is not null").select(
        "kafka_topic", "source_ts", "processed_ts").toPandas()
    raw["lag"] = (raw["processed_ts"] - raw["source_ts"]).dt.total_seconds()
    raw["hour"] = raw["source_ts"].dt.floor("h")
    assert len(got) == raw.groupby(["kafka_topic", "hour"]).ngroups
    for (topic, hour), grp in raw.groupby(["kafka_topic", "hour"]):
        r = got[(topic, hour.to_pydatetime())]
        lags = np.sort(grp["lag"].to_numpy())
        assert r["changes"] == len(lags)
        assert abs(r["max_seconds"] - lags[-1]) < 1e-6
        # The sketch returns an observed value whose rank is within 1/accuracy of the target.
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            rank = np.searchsorted(lags, r[col] - 1e-9)
            assert r[col] in set(np.round(lags, 6)) or np.isclose(lags, r[col]).any()
            assert abs(rank - q * len(lags)) <= 1 + len(lags) / 10_000
