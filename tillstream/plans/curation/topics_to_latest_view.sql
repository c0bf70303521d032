-- uses: judged_feed
SELECT row_number() OVER (ORDER BY msg_time, raw_ref_id)::INTEGER AS row_no,
       raw_ref_id, user_id, merchant_id, amount, shape, msg_time AS event_time
FROM (
    SELECT * FROM judged_feed WHERE reject_reason IS NULL
    ORDER BY msg_time DESC, raw_ref_id DESC LIMIT 15
)
