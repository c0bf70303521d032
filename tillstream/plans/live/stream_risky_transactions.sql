-- uses: judged_feed, risk_watchlist
SELECT topic, msg_partition, msg_offset, user_id, merchant_id, amount, reason
FROM judged_feed JOIN risk_watchlist ON user_id = customer_id
WHERE reject_reason IS NULL
