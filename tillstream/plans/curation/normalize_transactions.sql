-- uses: judged_messages
SELECT raw_ref_id, user_id, merchant_id, amount, shape, event_time
FROM judged_messages WHERE reject_reason IS NULL
