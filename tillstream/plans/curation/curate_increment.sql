-- uses: judged_messages
SELECT raw_ref_id, user_id, merchant_id, amount,
       TIMESTAMPTZ '2025-06-01 00:00:00+00' AS structured_at, shape, event_time
FROM judged_messages WHERE reject_reason IS NULL AND NOT curated
