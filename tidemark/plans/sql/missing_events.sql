-- Rows of the 2026-07-01 dump with no create or snapshot event in the log.
SELECT DISTINCT e.topic, e.id FROM (
    SELECT 'shopdb.public.customers' AS topic, id FROM customer_dumps WHERE CAST(dump_at AS DATE) = DATE '2026-07-01'
    UNION
    SELECT 'shopdb.public.products' AS topic, id FROM product_dumps WHERE CAST(dump_at AS DATE) = DATE '2026-07-01'
    UNION
    SELECT 'shopdb.public.orders' AS topic, id FROM order_dumps WHERE CAST(dump_at AS DATE) = DATE '2026-07-01'
    UNION
    SELECT 'shopdb.public.order_items' AS topic, id FROM order_item_dumps WHERE CAST(dump_at AS DATE) = DATE '2026-07-01'
    UNION
    SELECT 'shopdb.public.payments' AS topic, id FROM payment_dumps WHERE CAST(dump_at AS DATE) = DATE '2026-07-01') e
WHERE NOT EXISTS (
    SELECT 1 FROM raw_changes r
    WHERE r.kafka_topic = e.topic AND NOT r.is_tombstone AND r.op IN ('c', 'r')
        AND CAST(json_extract_string(r.event_key, '$.id') AS BIGINT) = e.id)
