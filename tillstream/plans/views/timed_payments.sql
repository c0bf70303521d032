-- uses: transactions
SELECT * FROM transactions
WHERE event_time IS NOT NULL AND user_id NOT IN ('Unknown', 'None')
