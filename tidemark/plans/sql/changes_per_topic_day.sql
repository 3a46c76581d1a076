-- Landed records per topic, UTC landing day and operation (tombstones apart).
SELECT kafka_topic AS topic, CAST(ingested_at AS DATE) AS day,
    CASE WHEN is_tombstone THEN 'tombstone' ELSE op END AS op, count(*) AS records
FROM raw_changes
GROUP BY ALL
