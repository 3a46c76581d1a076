"""Streaming ingest into the raw log: once per coordinate, restartable, replayable.

Records are made up for the test and written as small Parquet files that the
file source streams.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators.sink import replay_problems
from tidemark.spec import RAW_COLUMNS, RAW_SCHEMA, RECORD_SCHEMA
from tidemark.streaming.ingest import (IngestPaths, file_records, quarantined, read_positions_log,
                                       run_ingest, write_raw_log)

TOPIC = "shopdb.public.customers"
NOW = dt.datetime(2026, 5, 1)


def env(op, first, lsn):
    after = {"id": 1, "email": "x@example.org", "first_name": first, "last_name": "Q",
             "created_at": "2026-01-01T00:00:00.000000Z", "updated_at": "2026-01-01T00:00:00.000000Z"}
    return json.dumps({"payload": {"op": op, "before": None, "after": after, "ts_us": 1,
                                   "source": {"lsn": lsn, "txId": lsn, "ts_us": 1}}}).encode()


def rec(offset, first, partition=0, value="ok"):
    key = json.dumps({"payload": {"id": offset}}).encode()
    v = env("c", first, offset) if value == "ok" else value
    return (TOPIC, partition, offset, key, v, NOW)


def write_records(spark, folder, name, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def setup_paths(spark, stored_rows):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = IngestPaths(raw=f"{work}/raw", positions=f"{work}/positions",
                        quarantine=f"{work}/quarantine", checkpoint=f"{work}/ck")
    write_raw_log(spark.createDataFrame(stored_rows, RAW_SCHEMA), paths.raw, mode="errorifexists")
    return work, paths


def stored(offset, first):
    return (TOPIC, 0, offset, json.dumps({"id": offset}), env("c", first, offset).decode(), "c",
            False, None, None, None, offset, offset, NOW, NOW, NOW)


def coordinates(df):
    return Counter((r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]) for r in df.collect())


def test_ingest_appends_new_coordinates_once_and_quarantines(spark):
    work, paths = setup_paths(spark, [stored(0, "kept"), stored(1, "kept")])
    records = os.path.join(work, "records")
    write_records(spark, records, "part-a", [rec(1, "changed"), rec(2, "a"), rec(2, "a"),
                                             rec(3, "b", value=b"{bad")])
    write_records(spark, records, "part-b", [rec(4, "c"), rec(2, "a"), rec(5, "d", partition=1)])
    out = run_ingest(file_records(spark, f"{records}/*", max_files_per_trigger=1), paths,
                     resume=False)
    cov = coordinates(out)
    assert all(n == 1 for n in cov.values())
    assert {c[2] for c in cov} == {0, 1, 2, 4, 5}
    first = {r["kafka_offset"]: json.loads(r["event_payload"])["payload"]["after"]["first_name"]
             for r in out.collect()}
    assert first[1] == "kept"                       # the stored row wins over a differing record
    bad = quarantined(spark, paths).collect()
    assert [(r["offset"], r["reason"]) for r in bad] == [(3, "bad_value")]
    pos = read_positions_log(spark, paths.positions).groupBy("topic", "partition") \
        .agg(F.max("next_offset").alias("n")).collect()
    assert {(r["partition"], r["n"]) for r in pos} == {(0, 5), (1, 6)}
    assert out.where(F.col("kafka_offset") == 4).first()["ingested_at"] is not None


def test_restart_and_replay_give_the_same_log(spark):
    work, paths = setup_paths(spark, [stored(0, "kept")])
    records = os.path.join(work, "records")
    write_records(spark, records, "part-a", [rec(1, "a"), rec(2, "b")])
    first = run_ingest(file_records(spark, f"{records}/*"), paths, resume=True)
    before_restart = Counter(tuple(r) for r in first.select(*RAW_COLUMNS[:-1]).collect())
    # New data arrives after a stop; the same checkpoint resumes after part-a.
    write_records(spark, records, "part-b", [rec(3, "c"), rec(1, "a")])
    resumed = run_ingest(file_records(spark, f"{records}/*"), paths, resume=True)
    assert set(coordinates(resumed)) == {(TOPIC, 0, o) for o in (0, 1, 2, 3)}
    assert all(n == 1 for n in coordinates(resumed).values())
    kept = Counter(tuple(r) for r in resumed.where("kafka_offset < 3").select(*RAW_COLUMNS[:-1]).collect())
    assert kept == before_restart
    # A replay from the earliest offset with a fresh checkpoint changes nothing.
    snapshot = spark.createDataFrame(resumed.collect(), RAW_SCHEMA)
    replay_paths = IngestPaths(raw=paths.raw, positions=f"{work}/positions2",
                               quarantine=f"{work}/quarantine2", checkpoint=f"{work}/ck2")
    replayed = run_ingest(file_records(spark, f"{records}/*"), replay_paths, resume=False)
    assert replay_problems(snapshot, replayed).count() == 0


def test_resume_skips_records_below_saved_positions(spark):
    work, paths = setup_paths(spark, [])
    spark.createDataFrame([("g", TOPIC, 0, 2, NOW)],
                          "group_id string, topic string, partition int, next_offset bigint, "
                          "committed_at timestamp").write.parquet(f"{paths.positions}/batch=-1")
    records = os.path.join(work, "records")
    write_records(spark, records, "part-a", [rec(0, "a"), rec(1, "b"), rec(2, "c"), rec(3, "d")])
    out = run_ingest(file_records(spark, f"{records}/*"), paths, group_id="g", resume=True)
    assert {c[2] for c in coordinates(out)} == {2, 3}


def test_kafka_starting_offsets_from_saved_positions(spark):
    from tidemark.streaming.ingest import kafka_starting_offsets
    positions = spark.createDataFrame(
        [("g", TOPIC, 0, 5, NOW), ("g", TOPIC, 0, 9, NOW), ("g", TOPIC, 1, 3, NOW),
         ("other", TOPIC, 2, 7, NOW)],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp")
    spec = json.loads(kafka_starting_offsets(
        positions, "g", {TOPIC: [0, 1, 2], "shopdb.public.orders": [0, 1]}))
    assert spec == {TOPIC: {"0": 9, "1": 3, "2": -2}, "shopdb.public.orders": {"0": -2, "1": -2}}


def test_late_offsets_of_a_later_file_land(spark):
    work, paths = setup_paths(spark, [])
    records = os.path.join(work, "records")
    write_records(spark, records, "part-a", [rec(5, "a"), rec(6, "b")])
    run_ingest(file_records(spark, f"{records}/*"), paths)
    write_records(spark, records, "part-b", [rec(3, "c"), rec(7, "d")])
    out = run_ingest(file_records(spark, f"{records}/*"), paths)
    assert coordinates(out) == Counter((TOPIC, 0, o) for o in (3, 5, 6, 7))


def test_a_batch_that_runs_again_keeps_its_quarantine_and_positions(spark):
    from tidemark.streaming.ingest import ingest_batch
    _, paths = setup_paths(spark, [])
    batch = spark.createDataFrame([rec(1, "a"), rec(2, "b", value=b"{bad")], RECORD_SCHEMA)
    for _ in range(2):
        ingest_batch(batch, 0, paths, "g")
        assert [r["offset"] for r in quarantined(spark, paths).collect()] == [2]
        assert [r["next_offset"] for r in read_positions_log(spark, paths.positions).collect()] == [3]
        assert spark.read.parquet(paths.raw).count() == 1


def test_a_new_checkpoint_keeps_the_earlier_quarantine(spark):
    work, paths = setup_paths(spark, [])
    records = os.path.join(work, "records")
    write_records(spark, records, "part-a", [rec(1, "a", value=b"{bad")])
    run_ingest(file_records(spark, f"{records}/part-a"), paths)
    write_records(spark, records, "part-b", [rec(2, "b", value=b"[]")])
    again = IngestPaths(paths.raw, paths.positions, paths.quarantine, f"{work}/ck2")
    run_ingest(file_records(spark, f"{records}/part-b"), again)
    assert {r["offset"] for r in quarantined(spark, paths).collect()} == {1, 2}


def test_appending_twice_adds_nothing_the_second_time(spark):
    from tidemark.operators.decode import decode_changes
    from tidemark.streaming.ingest import append_new
    work, paths = setup_paths(spark, [stored(0, "kept")])
    decoded = decode_changes(spark.createDataFrame([rec(0, "x"), rec(1, "a"), rec(1, "a")], RECORD_SCHEMA))
    earlier = spark.read.schema(RAW_SCHEMA).parquet(paths.raw)
    for _ in range(2):
        out = append_new(decoded, f"{work}/log", earlier=earlier)
        assert coordinates(out) == Counter([(TOPIC, 0, 1)])
