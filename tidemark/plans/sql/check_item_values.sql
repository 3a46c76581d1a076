-- Items with a non-positive quantity or a negative price.
WITH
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
SELECT order_item_id, order_id, quantity, unit_price FROM i_live
WHERE quantity <= 0 OR unit_price < 0
