-- Timed payments as a stream tells them apart: by value, not by first append.
SELECT DISTINCT raw_ref_id, user_id, amount, event_time
FROM tx_history
WHERE event_time IS NOT NULL AND user_id NOT IN ('Unknown', 'None')
