WITH delays AS (
    SELECT topic,
           epoch_us(max(msg_time) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
               - epoch_us(msg_time) AS lateness
    FROM topic_messages
)
SELECT topic, wait_minutes, count(*) AS message_count,
       count(*) FILTER (lateness > wait_minutes::BIGINT * 60000000) AS late_count,
       max(lateness) / 1e6 AS max_lateness_seconds
FROM (SELECT *, unnest([0, 1, 10, 60, 1440]) AS wait_minutes FROM delays)
GROUP BY topic, wait_minutes
