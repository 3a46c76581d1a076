-- Canonical orders events: one row image per non-tombstone record.
WITH
o_stg AS (
    SELECT
        CAST(json_extract_string(event_key, '$.id') AS BIGINT) AS order_id,
        CAST(json_extract_string(event_payload, '$.payload.before.customer_id') AS BIGINT) AS before_customer_id,
        json_extract_string(event_payload, '$.payload.before.status') AS before_status,
        CAST(json_extract_string(event_payload, '$.payload.before.total_amount') AS DECIMAL(12,2)) AS before_total_amount,
        CAST(json_extract_string(event_payload, '$.payload.before.created_at') AS TIMESTAMPTZ) AS before_created_at,
        CAST(json_extract_string(event_payload, '$.payload.before.updated_at') AS TIMESTAMPTZ) AS before_updated_at,
        CAST(json_extract_string(event_payload, '$.payload.after.customer_id') AS BIGINT) AS after_customer_id,
        json_extract_string(event_payload, '$.payload.after.status') AS after_status,
        CAST(json_extract_string(event_payload, '$.payload.after.total_amount') AS DECIMAL(12,2)) AS after_total_amount,
        CAST(json_extract_string(event_payload, '$.payload.after.created_at') AS TIMESTAMPTZ) AS after_created_at,
        CAST(json_extract_string(event_payload, '$.payload.after.updated_at') AS TIMESTAMPTZ) AS after_updated_at,
        op,
        is_tombstone,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM raw_changes
    WHERE kafka_topic = 'shopdb.public.orders'
),
o_ev AS (
    SELECT
        order_id,
        CASE WHEN op = 'd' THEN before_customer_id ELSE after_customer_id END AS customer_id,
        CASE WHEN op = 'd' THEN before_status ELSE after_status END AS status,
        CASE WHEN op = 'd' THEN before_total_amount ELSE after_total_amount END AS total_amount,
        CASE WHEN op = 'd' THEN before_created_at ELSE after_created_at END AS created_at,
        CASE WHEN op = 'd' THEN before_updated_at ELSE after_updated_at END AS updated_at,
        op,
        op = 'd' AS is_deleted,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM o_stg
    WHERE NOT is_tombstone
)
SELECT * FROM o_ev
