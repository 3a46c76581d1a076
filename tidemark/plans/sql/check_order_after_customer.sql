-- Orders created before their customer.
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
),
c_cur AS (
    SELECT customer_id, email, first_name, last_name, created_at, updated_at, is_deleted, source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM c_ev
    QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY source_lsn DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC) = 1
),
c_live AS (SELECT * FROM c_cur WHERE NOT is_deleted),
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
),
o_cur AS (
    SELECT order_id, customer_id, status, total_amount, created_at, updated_at, is_deleted, source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM o_ev
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY source_lsn DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC) = 1
),
o_live AS (SELECT * FROM o_cur WHERE NOT is_deleted)
SELECT o.order_id, o.customer_id, o.created_at AS order_created_at, c.created_at AS customer_created_at
FROM o_live o JOIN c_live c ON c.customer_id = o.customer_id WHERE o.created_at < c.created_at
