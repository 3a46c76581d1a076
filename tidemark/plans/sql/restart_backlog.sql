-- Records a restart would read again per landed partition.
SELECT l.kafka_topic, l.kafka_partition, l.landed_offset, s.next_offset AS saved_offset,
    l.landed_offset - s.next_offset AS replayed
FROM (SELECT kafka_topic, kafka_partition, max(kafka_offset) + 1 AS landed_offset FROM raw_changes GROUP BY ALL) l
LEFT JOIN (SELECT topic, partition, max(next_offset) AS next_offset FROM consumer_positions
           WHERE group_id = 'shop-warehouse-ingest' GROUP BY ALL) s
    ON s.topic = l.kafka_topic AND s.partition = l.kafka_partition
