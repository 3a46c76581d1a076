-- Operation-order audit of the raw log per key.
WITH r AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, op, is_tombstone, source_lsn,
        CAST(json_extract_string(event_key, '$.id') AS BIGINT) AS id,
        json_extract_string(event_payload, '$.payload.source.snapshot') AS snap
    FROM raw_changes
)
SELECT kafka_topic, kafka_partition, kafka_offset, id, op, 'snapshot_flag' AS rule FROM r
WHERE NOT is_tombstone AND ((op = 'r' AND (snap IS NULL OR snap = 'false'))
    OR (op IN ('c', 'u', 'd') AND (snap IS NULL OR snap <> 'false')))
UNION ALL
SELECT kafka_topic, kafka_partition, kafka_offset, id, op, 'orphan_tombstone' FROM (
    SELECT *, lag(op) OVER (PARTITION BY kafka_topic, kafka_partition, id ORDER BY kafka_offset) AS prev_op FROM r)
WHERE is_tombstone AND prev_op IS DISTINCT FROM 'd'
UNION ALL
SELECT kafka_topic, kafka_partition, kafka_offset, id, op, 'no_create' FROM r u
WHERE NOT is_tombstone AND op IN ('u', 'd') AND NOT EXISTS (
    SELECT 1 FROM r c WHERE c.kafka_topic = u.kafka_topic AND c.id IS NOT DISTINCT FROM u.id
        AND NOT c.is_tombstone AND c.op IN ('c', 'r')
        AND (CASE WHEN c.source_lsn IS NULL THEN 1 ELSE 0 END, c.source_lsn, c.kafka_offset)
          < (CASE WHEN u.source_lsn IS NULL THEN 1 ELSE 0 END, u.source_lsn, u.kafka_offset))
