-- uses: judged_messages
SELECT tx_id, count(*) AS message_count,
       count(DISTINCT (user_id, merchant_id, amount)) AS version_count,
       version_count > 1 AS conflicting,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM judged_messages
WHERE reject_reason IS NULL AND shape = 'document' AND tx_id IS NOT NULL
GROUP BY tx_id
HAVING message_count >= 2
