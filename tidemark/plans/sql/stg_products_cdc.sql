-- Typed staging of the products topic: one row per raw record, both images as columns.
WITH
p_stg AS (
    SELECT
        CAST(json_extract_string(event_key, '$.id') AS BIGINT) AS product_id,
        json_extract_string(event_payload, '$.payload.before.name') AS before_name,
        json_extract_string(event_payload, '$.payload.before.category') AS before_category,
        CAST(json_extract_string(event_payload, '$.payload.before.price') AS DECIMAL(12,2)) AS before_price,
        CAST(json_extract_string(event_payload, '$.payload.before.created_at') AS TIMESTAMPTZ) AS before_created_at,
        CAST(json_extract_string(event_payload, '$.payload.before.updated_at') AS TIMESTAMPTZ) AS before_updated_at,
        json_extract_string(event_payload, '$.payload.after.name') AS after_name,
        json_extract_string(event_payload, '$.payload.after.category') AS after_category,
        CAST(json_extract_string(event_payload, '$.payload.after.price') AS DECIMAL(12,2)) AS after_price,
        CAST(json_extract_string(event_payload, '$.payload.after.created_at') AS TIMESTAMPTZ) AS after_created_at,
        CAST(json_extract_string(event_payload, '$.payload.after.updated_at') AS TIMESTAMPTZ) AS after_updated_at,
        op,
        is_tombstone,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM raw_changes
    WHERE kafka_topic = 'shopdb.public.products'
)
SELECT * FROM p_stg
