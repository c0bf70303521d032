-- uses: judged_messages
SELECT if(l.landed_at < TIMESTAMPTZ '2025-04-22 00:00:00+00'
          AND (m.curated OR m.reject_reason IS NOT NULL), 'archive', 'landing') AS store,
       m.raw_ref_id, l.source_topic, l.source_partition, l.source_offset, l.raw_payload,
       l.event_time, l.landed_at
FROM landing_zone l
JOIN judged_messages m ON m.raw_ref_id = md5(concat_ws(
    '_', l.source_topic, l.source_partition, l.source_offset, coalesce(l.raw_payload, 'None')))
