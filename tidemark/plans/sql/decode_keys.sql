-- Key payloads of records with coordinates and a valid key.
WITH
rec AS (SELECT topic, "partition", "offset", key,
        CASE WHEN json_valid(decode(key)) THEN decode(key) END AS k FROM change_records)
SELECT topic, "partition", "offset", json_extract(k, '$.payload')::VARCHAR AS event_key FROM rec
WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
    AND (key IS NULL OR coalesce(json_type(k, '$.payload') = 'OBJECT', false))
