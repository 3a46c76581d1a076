-- Product 1 updates whose new price is the text 49.99.
SELECT kafka_topic, kafka_partition, kafka_offset, source_lsn, source_ts, event_payload
FROM raw_changes
WHERE kafka_topic = 'shopdb.public.products' AND NOT is_tombstone AND op = 'u'
    AND CAST(json_extract_string(event_key, '$.id') AS BIGINT) = 1
    AND json_extract_string(event_payload, '$.payload.after.price') = '49.99'
