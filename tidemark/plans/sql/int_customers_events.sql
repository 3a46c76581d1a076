-- Canonical customers events: one row image per non-tombstone record.
WITH
c_stg AS (
    SELECT
        CAST(json_extract_string(event_key, '$.id') AS BIGINT) AS customer_id,
        json_extract_string(event_payload, '$.payload.before.email') AS before_email,
        json_extract_string(event_payload, '$.payload.before.first_name') AS before_first_name,
        json_extract_string(event_payload, '$.payload.before.last_name') AS before_last_name,
        CAST(json_extract_string(event_payload, '$.payload.before.created_at') AS TIMESTAMPTZ) AS before_created_at,
        CAST(json_extract_string(event_payload, '$.payload.before.updated_at') AS TIMESTAMPTZ) AS before_updated_at,
        json_extract_string(event_payload, '$.payload.after.email') AS after_email,
        json_extract_string(event_payload, '$.payload.after.first_name') AS after_first_name,
        json_extract_string(event_payload, '$.payload.after.last_name') AS after_last_name,
        CAST(json_extract_string(event_payload, '$.payload.after.created_at') AS TIMESTAMPTZ) AS after_created_at,
        CAST(json_extract_string(event_payload, '$.payload.after.updated_at') AS TIMESTAMPTZ) AS after_updated_at,
        op,
        is_tombstone,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM raw_changes
    WHERE kafka_topic = 'shopdb.public.customers'
),
c_ev AS (
    SELECT
        customer_id,
        CASE WHEN op = 'd' THEN before_email ELSE after_email END AS email,
        CASE WHEN op = 'd' THEN before_first_name ELSE after_first_name END AS first_name,
        CASE WHEN op = 'd' THEN before_last_name ELSE after_last_name END AS last_name,
        CASE WHEN op = 'd' THEN before_created_at ELSE after_created_at END AS created_at,
        CASE WHEN op = 'd' THEN before_updated_at ELSE after_updated_at END AS updated_at,
        op,
        op = 'd' AS is_deleted,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM c_stg
    WHERE NOT is_tombstone
)
SELECT * FROM c_ev
