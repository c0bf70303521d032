SELECT topic, msg_partition, msg_offset, msg_time
FROM topic_messages
WHERE topic IN ('neo4j-tx-topic', 'mongo-tx-topic', 'redis-tx-topic')
QUALIFY msg_value IS NULL OR coalesce(epoch_us(msg_time) - epoch_us(lag(msg_time) OVER (
    PARTITION BY topic, msg_value ORDER BY msg_time, msg_partition, msg_offset
)) > 120000000, true)
