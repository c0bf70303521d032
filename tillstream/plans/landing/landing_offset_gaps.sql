WITH gaps AS (
    SELECT source_topic, source_partition, source_offset + 1 AS first_missing,
           lead(source_offset) OVER (
               PARTITION BY source_topic, source_partition ORDER BY source_offset
           ) - 1 AS last_missing
    FROM landing_zone
    QUALIFY last_missing >= first_missing
)
SELECT *, last_missing - first_missing + 1 AS missing_count,
       (SELECT count(*) FROM topic_messages
        WHERE topic = source_topic AND msg_partition = source_partition
          AND msg_offset BETWEEN first_missing AND last_missing) AS recoverable_count
FROM gaps
