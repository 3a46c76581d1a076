-- Latest products state per id by log position (NULL LSN latest), deletes included.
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
),
p_ev AS (
    SELECT
        product_id,
        CASE WHEN op = 'd' THEN before_name ELSE after_name END AS name,
        CASE WHEN op = 'd' THEN before_category ELSE after_category END AS category,
        CASE WHEN op = 'd' THEN before_price ELSE after_price END AS price,
        CASE WHEN op = 'd' THEN before_created_at ELSE after_created_at END AS created_at,
        CASE WHEN op = 'd' THEN before_updated_at ELSE after_updated_at END AS updated_at,
        op,
        op = 'd' AS is_deleted,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM p_stg
    WHERE NOT is_tombstone
),
p_cur AS (
    SELECT product_id, name, category, price, created_at, updated_at, is_deleted, source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM p_ev
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY source_lsn DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC) = 1
)
SELECT * FROM p_cur
