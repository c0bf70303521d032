SELECT row_number() OVER (ORDER BY structured_at, event_time NULLS FIRST, raw_ref_id)::INTEGER
           AS row_no,
       raw_ref_id, user_id, merchant_id, amount, structured_at
FROM (
    SELECT * FROM tx_history
    ORDER BY structured_at DESC, event_time DESC NULLS LAST, raw_ref_id DESC LIMIT 15
)
