SELECT 'current' AS layout, source_topic, raw_payload, landed_at,
       source_partition, source_offset, event_time
FROM landing_zone
UNION ALL
SELECT 'legacy', source_topic, raw_payload, landed_at, NULL, NULL, NULL FROM legacy_landing
