-- Next offset per topic and partition, from the raw log.
SELECT kafka_topic, kafka_partition, max(kafka_offset) + 1 AS next_offset
FROM raw_changes GROUP BY kafka_topic, kafka_partition
