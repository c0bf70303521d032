SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landing_date,
       source_topic, source_partition, source_offset, landed_at, raw_payload, event_time
FROM landing_zone
QUALIFY row_number() OVER (
    PARTITION BY source_topic, source_partition, source_offset, raw_payload ORDER BY landed_at
) = 1
