-- Typed staging of the order_items topic: one row per raw record, both images as columns.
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
)
SELECT * FROM i_stg
