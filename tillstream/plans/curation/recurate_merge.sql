-- uses: transactions, normalize_transactions
WITH written AS (
    SELECT * FROM normalize_transactions
    EXCEPT SELECT raw_ref_id, user_id, merchant_id, amount, shape, event_time FROM transactions
)
SELECT raw_ref_id, user_id, merchant_id, amount, structured_at, shape, event_time,
       'unchanged' AS merge_action
FROM transactions ANTI JOIN written USING (raw_ref_id)
UNION ALL
SELECT raw_ref_id, user_id, merchant_id, amount, TIMESTAMPTZ '2025-06-01 00:00:00+00', shape,
       event_time, if(raw_ref_id IN (SELECT raw_ref_id FROM transactions), 'updated', 'inserted')
FROM written
