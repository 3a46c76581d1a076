-- Declared value-set tests on op (the calendar's months and weekdays are in range by construction).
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
i_stg AS (
    SELECT
        CAST(json_extract_string(event_key, '$.id') AS BIGINT) AS order_item_id,
        CAST(json_extract_string(event_payload, '$.payload.before.order_id') AS BIGINT) AS before_order_id,
        CAST(json_extract_string(event_payload, '$.payload.before.product_id') AS BIGINT) AS before_product_id,
        CAST(json_extract_string(event_payload, '$.payload.before.quantity') AS INTEGER) AS before_quantity,
        CAST(json_extract_string(event_payload, '$.payload.before.unit_price') AS DECIMAL(12,2)) AS before_unit_price,
        CAST(json_extract_string(event_payload, '$.payload.after.order_id') AS BIGINT) AS after_order_id,
        CAST(json_extract_string(event_payload, '$.payload.after.product_id') AS BIGINT) AS after_product_id,
        CAST(json_extract_string(event_payload, '$.payload.after.quantity') AS INTEGER) AS after_quantity,
        CAST(json_extract_string(event_payload, '$.payload.after.unit_price') AS DECIMAL(12,2)) AS after_unit_price,
        op,
        is_tombstone,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM raw_changes
    WHERE kafka_topic = 'shopdb.public.order_items'
),
i_ev AS (
    SELECT
        order_item_id,
        CASE WHEN op = 'd' THEN before_order_id ELSE after_order_id END AS order_id,
        CASE WHEN op = 'd' THEN before_product_id ELSE after_product_id END AS product_id,
        CASE WHEN op = 'd' THEN before_quantity ELSE after_quantity END AS quantity,
        CASE WHEN op = 'd' THEN before_unit_price ELSE after_unit_price END AS unit_price,
        op,
        op = 'd' AS is_deleted,
        source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM i_stg
    WHERE NOT is_tombstone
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
)
SELECT 'stg_customers_cdc' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM c_stg WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'int_customers_events' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM c_ev WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'stg_products_cdc' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM p_stg WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'int_products_events' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM p_ev WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'stg_orders_cdc' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM o_stg WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'int_orders_events' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM o_ev WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'stg_order_items_cdc' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM i_stg WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'int_order_items_events' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM i_ev WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'stg_payments_cdc' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM y_stg WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
UNION ALL
SELECT 'int_payments_events' AS model, 'op' AS "column", op AS value, count(*) AS occurrences FROM y_ev WHERE op IS NOT NULL AND op NOT IN ('r', 'c', 'u', 'd') GROUP BY op
