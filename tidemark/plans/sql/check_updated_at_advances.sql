-- Updates that do not raise updated_at, outside repeated changes in one transaction.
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
)
SELECT 'customers' AS entity, customer_id AS id, kafka_topic, kafka_partition, kafka_offset, before_updated_at, after_updated_at
FROM (SELECT *, lag(source_tx_id) OVER (PARTITION BY customer_id ORDER BY source_lsn ASC NULLS LAST, kafka_offset, kafka_partition) AS prev_tx
      FROM c_stg WHERE NOT is_tombstone)
WHERE op = 'u' AND NOT coalesce(prev_tx = source_tx_id, false) AND after_updated_at <= before_updated_at
UNION ALL
SELECT 'products' AS entity, product_id AS id, kafka_topic, kafka_partition, kafka_offset, before_updated_at, after_updated_at
FROM (SELECT *, lag(source_tx_id) OVER (PARTITION BY product_id ORDER BY source_lsn ASC NULLS LAST, kafka_offset, kafka_partition) AS prev_tx
      FROM p_stg WHERE NOT is_tombstone)
WHERE op = 'u' AND NOT coalesce(prev_tx = source_tx_id, false) AND after_updated_at <= before_updated_at
UNION ALL
SELECT 'orders' AS entity, order_id AS id, kafka_topic, kafka_partition, kafka_offset, before_updated_at, after_updated_at
FROM (SELECT *, lag(source_tx_id) OVER (PARTITION BY order_id ORDER BY source_lsn ASC NULLS LAST, kafka_offset, kafka_partition) AS prev_tx
      FROM o_stg WHERE NOT is_tombstone)
WHERE op = 'u' AND NOT coalesce(prev_tx = source_tx_id, false) AND after_updated_at <= before_updated_at
UNION ALL
SELECT 'payments' AS entity, payment_id AS id, kafka_topic, kafka_partition, kafka_offset, before_updated_at, after_updated_at
FROM (SELECT *, lag(source_tx_id) OVER (PARTITION BY payment_id ORDER BY source_lsn ASC NULLS LAST, kafka_offset, kafka_partition) AS prev_tx
      FROM y_stg WHERE NOT is_tombstone)
WHERE op = 'u' AND NOT coalesce(prev_tx = source_tx_id, false) AND after_updated_at <= before_updated_at
