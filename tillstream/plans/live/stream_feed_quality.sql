-- uses: judged_feed
SELECT topic, time_bucket(INTERVAL 1 HOUR, msg_time) AS hour_start, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       count(reject_reason) AS rejected_count,
       count(*) FILTER (reject_reason IS NULL AND shape <> CASE topic
           WHEN 'neo4j-tx-topic' THEN 'graph' WHEN 'mongo-tx-topic' THEN 'document'
           ELSE 'keyvalue' END) AS misrouted_count,
       count(*) FILTER (reject_reason IS NULL
           AND list_has_any([user_id, merchant_id], ['Unknown', 'None'])) AS unknown_id_count
FROM judged_feed GROUP BY topic, hour_start
