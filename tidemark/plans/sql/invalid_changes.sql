-- Records the decoder rejects, with the first rule broken.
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
            WHEN json_type(v, '$.payload.source.ts_us') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                OR try_cast(json_extract_string(v, '$.payload.source.ts_us') AS HUGEINT)
                    NOT BETWEEN -62135596800000000 AND 253402300799999999 THEN 'bad_source_ts'
            WHEN json_type(v, '$.payload.ts_us') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                OR try_cast(json_extract_string(v, '$.payload.ts_us') AS HUGEINT)
                    NOT BETWEEN -62135596800000000 AND 253402300799999999 THEN 'bad_processed_ts'
        END AS reason
    FROM rec
)
SELECT topic, "partition", "offset", key, value, reason FROM chk WHERE reason IS NOT NULL
