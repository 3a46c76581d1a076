"""Record validation and decoding, on records built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.operators.decode import decode_changes, decode_keys, invalid_changes
from tidemark.spec import RECORD_SCHEMA

TOPIC = "shopdb.public.products"
FIRST, LAST = -62_135_596_800_000_000, 253_402_300_799_999_999       # microseconds of the years 1 to 9999


def key(i=42):
    return json.dumps({"schema": {"type": "struct"}, "payload": {"id": i}}).encode()


def envelope(op="u", before=None, after=None, source=None, ts_us=1790745055401238, **extra):
    src = {"db": "shop", "schema": "public", "table": "products", "txId": 800,
           "lsn": 28182856, "ts_us": 1790745054949070, "snapshot": "false"}
    if source is not None:
        src = source
    payload = {"before": before, "after": after, "source": src, "op": op, "ts_us": ts_us, **extra}
    return json.dumps({"schema": {"type": "struct"}, "payload": payload}).encode()


def records(spark, rows):
    ts = dt.datetime(2026, 9, 30, 5, 10, 55)
    return spark.createDataFrame([(t, p, o, k, v, ts) for t, p, o, k, v in rows], RECORD_SCHEMA)


def test_each_rule_gives_its_reason(spark):
    good = envelope()
    rows = [
        (None, 0, 1, key(), good),                       # missing_coordinates
        (TOPIC, 0, 2, b"{bad", good),                    # bad_key: not JSON
        (TOPIC, 0, 3, b'{"payload": 5}', good),          # bad_key: payload not an object
        (TOPIC, 0, 4, b"[]", None),                      # bad_key on a tombstone
        (TOPIC, 0, 5, key(), b"{bad"),                   # bad_value: not JSON
        (TOPIC, 0, 6, key(), b"[]"),                     # bad_value: not an object
        (TOPIC, 0, 7, key(), b"null"),                   # bad_value: JSON null is not a tombstone
        (TOPIC, 0, 8, key(), b"{}"),                     # bad_value: no payload
        (TOPIC, 0, 9, key(), envelope(op="t")),          # bad_op: truncate
        (TOPIC, 0, 10, key(), envelope(source="x")),     # bad_source: not an object
        (TOPIC, 0, 11, key(), json.dumps({"payload": {"op": "c"}}).encode()),  # bad_source: absent
        (TOPIC, 0, 12, key(), envelope(source={"ts_us": "12"})),   # bad_source_ts: string
        (TOPIC, 0, 13, key(), envelope(source={"ts_us": 1.5})),    # bad_source_ts: fraction
        (TOPIC, 0, 14, key(), envelope(source={"ts_us": True})),   # bad_source_ts: boolean
        (TOPIC, 0, 15, key(), envelope(ts_us="12")),               # bad_processed_ts
        (TOPIC, 0, 116, key(), envelope(source={"ts_us": 1.0})),    # bad_source_ts: written with decimals
        (TOPIC, 0, 117, key(), envelope(ts_us=100.0)),              # bad_processed_ts: the same
        # One microsecond before the year 1 and after the year 9999, and more than 64 bits.
        *[(TOPIC, 1, i, key(), envelope(source={"ts_us": n})) for i, n in ((200, FIRST - 1), (201, LAST + 1), (202, 10**25))],
        *[(TOPIC, 1, i, key(), envelope(ts_us=n)) for i, n in ((210, FIRST - 1), (211, LAST + 1), (212, 10**25))],
        (TOPIC, 0, 213, key(), envelope(source={"ts_us": FIRST}, ts_us=LAST)),     # valid: the limits
        (TOPIC, 0, 16, key(), good),                               # valid
        (TOPIC, 0, 17, None, good),                                # valid: NULL key
        (TOPIC, 0, 18, key(), None),                               # valid tombstone
        (TOPIC, 0, 19, key(), envelope(source={"ts_us": None})),   # valid: null timestamp
    ]
    got = {r["offset"]: r["reason"] for r in invalid_changes(records(spark, rows)).collect()}
    assert got == {
        1: "missing_coordinates", 2: "bad_key", 3: "bad_key", 4: "bad_key", 5: "bad_value",
        6: "bad_value", 7: "bad_value", 8: "bad_value", 9: "bad_op", 10: "bad_source",
        11: "bad_source", 12: "bad_source_ts", 13: "bad_source_ts", 14: "bad_source_ts",
        15: "bad_processed_ts", 116: "bad_source_ts", 117: "bad_processed_ts",
        **dict.fromkeys((200, 201, 202), "bad_source_ts"), **dict.fromkeys((210, 211, 212), "bad_processed_ts"),
    }
    decoded = decode_changes(records(spark, rows))
    assert sorted(r["kafka_offset"] for r in decoded.select("kafka_offset").collect()) == [16, 17, 18, 19, 213]


def test_decoded_fields(spark):
    before = {"id": 42, "name": "Lamp", "category": "Home", "price": "100.00"}
    after = {**before, "price": "1099.99"}
    rows = [(TOPIC, 0, 123, key(), envelope("u", before, after)), (TOPIC, 0, 124, key(), None)]
    out = {r["kafka_offset"]: r for r in decode_changes(records(spark, rows)).collect()}
    u = out[123]
    assert json.loads(u["event_key"]) == {"id": 42}
    assert (u["op"], u["is_tombstone"], u["source_db"], u["source_schema"], u["source_table"]) == \
        ("u", False, "shop", "public", "products")
    assert (u["source_lsn"], u["source_tx_id"]) == (28182856, 800)
    assert u["source_ts"] == dt.datetime(2026, 9, 30, 5, 10, 54, 949070)
    assert u["processed_ts"] == dt.datetime(2026, 9, 30, 5, 10, 55, 401238)
    assert json.loads(u["event_payload"])["payload"]["after"]["price"] == "1099.99"
    t = out[124]
    assert t["is_tombstone"] and json.loads(t["event_key"]) == {"id": 42}
    assert all(t[c] is None for c in ("event_payload", "op", "source_db", "source_lsn",
                                      "source_ts", "processed_ts"))


def test_decode_keys_keeps_null_keys_and_drops_bad_ones(spark):
    rows = [(TOPIC, 0, 1, key(7), None), (TOPIC, 0, 2, None, None), (TOPIC, 0, 3, b"[]", None),
            (None, 0, 4, key(), None), (TOPIC, 0, 5, key(7), None)]
    got = sorted((r["offset"], r["event_key"] and json.loads(r["event_key"]))
                 for r in decode_keys(records(spark, rows)).collect())
    assert got == [(1, {"id": 7}), (2, None), (5, {"id": 7})]
