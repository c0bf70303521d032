-- uses: feed
SELECT topic AS source_topic, msg_partition AS source_partition, msg_offset AS source_offset,
       raw_payload, msg_time AS event_time, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS landed_at,
       if(msg_offset < (SELECT max(l.source_offset) FROM landing_zone l
                        WHERE l.source_topic = topic AND l.source_partition = msg_partition),
          'gap', 'backlog') AS cause
FROM feed
ANTI JOIN landing_zone l ON l.source_topic = topic
    AND l.source_partition = msg_partition AND l.source_offset = msg_offset
