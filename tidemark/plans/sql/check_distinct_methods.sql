-- Orders repeating a payment method.
WITH
y_stg AS (
    SELECT
        CAST(json_extract_string(event_key, '$.id') AS BIGINT) AS payment_id,
        CAST(json_extract_string(event_payload, '$.payload.before.order_id') AS BIGINT) AS before_order_id,
        json_extract_string(event_payload, '$.payload.before.payment_method') AS before_payment_method,
        json_extract_string(event_payload, '$.payload.before.status') AS before_status,
        CAST(json_extract_string(event_payload, '$.payload.before.amount') AS DECIMAL(12,2)) AS before_amount,
        CAST(json_extract_string(event_payload, '$.payload.before.created_at') AS TIMESTAMPTZ) AS before_created_at,
        CAST(json_extract_string(event_payload, '$.payload.before.updated_at') AS TIMESTAMPTZ) AS before_updated_at,
        CAST(json_extract_string(event_payload, '$.payload.after.order_id') AS BIGINT) AS after_order_id,
        json_extract_string(event_payload, '$.payload.after.payment_method') AS after_payment_method,
        json_extract_string(event_payload, '$.payload.after.status') AS after_status,
        CAST(json_extract_string(event_payload, '$.payload.after.amount') AS DECIMAL(12,2)) AS after_amount,
        CAST(json_extract_string(event_payload, '$.payload.after.created_at') AS TIMESTAMPTZ) AS after_created_at,
        CAST(json_extract_string(event_payload, '$.payload.after.updated_at') AS TIMESTAMPTZ) AS after_updated_at,
        op,
        is_tombstone,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM raw_changes
    WHERE kafka_topic = 'shopdb.public.payments'
),
y_ev AS (
    SELECT
        payment_id,
        CASE WHEN op = 'd' THEN before_order_id ELSE after_order_id END AS order_id,
        CASE WHEN op = 'd' THEN before_payment_method ELSE after_payment_method END AS payment_method,
        CASE WHEN op = 'd' THEN before_status ELSE after_status END AS status,
        CASE WHEN op = 'd' THEN before_amount ELSE after_amount END AS amount,
        CASE WHEN op = 'd' THEN before_created_at ELSE after_created_at END AS created_at,
        CASE WHEN op = 'd' THEN before_updated_at ELSE after_updated_at END AS updated_at,
        op,
        op = 'd' AS is_deleted,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM y_stg
    WHERE NOT is_tombstone
),
y_cur AS (
    SELECT payment_id, order_id, payment_method, status, amount, created_at, updated_at, is_deleted, source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM y_ev
    QUALIFY row_number() OVER (PARTITION BY payment_id
        ORDER BY source_lsn DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC) = 1
),
y_live AS (SELECT * FROM y_cur WHERE NOT is_deleted)
SELECT order_id, count(*) AS attempts, count(DISTINCT payment_method) AS methods
FROM y_live GROUP BY order_id HAVING count(*) <> count(DISTINCT payment_method)
