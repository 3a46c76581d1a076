-- Decoded records whose coordinates the raw log does not hold yet, one per coordinate.
WITH
raw_rec AS (
    SELECT *, decode(key) AS key_text, decode(value) AS value_text FROM change_records
),
rec AS (
    SELECT *, CASE WHEN json_valid(key_text) THEN key_text END AS k,
        CASE WHEN json_valid(value_text) THEN value_text END AS v
    FROM raw_rec
),
chk AS (
    SELECT *,
        CASE
            WHEN topic IS NULL OR "partition" IS NULL OR "offset" IS NULL THEN 'missing_coordinates'
            WHEN key IS NOT NULL AND json_type(k, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'bad_key'
            WHEN value IS NULL THEN NULL
            WHEN json_type(v, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'bad_value'
            WHEN coalesce(json_extract_string(v, '$.payload.op') NOT IN ('c', 'u', 'd', 'r'), true)
                OR json_type(v, '$.payload.op') IS DISTINCT FROM 'VARCHAR' THEN 'bad_op'
            WHEN json_type(v, '$.payload.source') IS DISTINCT FROM 'OBJECT' THEN 'bad_source'
            WHEN json_type(v, '$.payload.source.ts_us') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'bad_source_ts'
            WHEN json_type(v, '$.payload.ts_us') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'bad_processed_ts'
        END AS reason
    FROM rec
),
dec AS (
    SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
        json_extract(k, '$.payload')::VARCHAR AS event_key,
        value_text AS event_payload,
        json_extract_string(v, '$.payload.op') AS op,
        value IS NULL AS is_tombstone,
        json_extract_string(v, '$.payload.source.db') AS source_db,
        json_extract_string(v, '$.payload.source.schema') AS source_schema,
        json_extract_string(v, '$.payload.source.table') AS source_table,
        CAST(json_extract(v, '$.payload.source.lsn') AS BIGINT) AS source_lsn,
        CAST(json_extract(v, '$.payload.source.txId') AS BIGINT) AS source_tx_id,
        make_timestamptz(CAST(json_extract(v, '$.payload.source.ts_us') AS BIGINT)) AS source_ts,
        make_timestamptz(CAST(json_extract(v, '$.payload.ts_us') AS BIGINT)) AS processed_ts
    FROM chk WHERE reason IS NULL
)
SELECT * FROM (SELECT DISTINCT ON (kafka_topic, kafka_partition, kafka_offset) * FROM dec
    ORDER BY kafka_topic, kafka_partition, kafka_offset) d
WHERE NOT EXISTS (SELECT 1 FROM raw_changes r WHERE r.kafka_topic = d.kafka_topic
    AND r.kafka_partition = d.kafka_partition AND r.kafka_offset = d.kafka_offset)
