-- Items whose order predates the product.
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
),
p_live AS (SELECT * FROM p_cur WHERE NOT is_deleted),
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
o_live AS (SELECT * FROM o_cur WHERE NOT is_deleted),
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
i_cur AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price, is_deleted, source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
    FROM i_ev
    QUALIFY row_number() OVER (PARTITION BY order_item_id
        ORDER BY source_lsn DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC) = 1
),
i_live AS (SELECT * FROM i_cur WHERE NOT is_deleted)
SELECT i.order_item_id, i.order_id, i.product_id, o.created_at AS order_created_at, p.created_at AS product_created_at
FROM i_live i JOIN o_live o ON o.order_id = i.order_id JOIN p_live p ON p.product_id = i.product_id
WHERE o.created_at < p.created_at
