-- uses: judged_feed
SELECT user_id, count(*) OVER u AS tx_count,
       sum(if(isfinite(amount), amount, 0)) OVER u AS total_amount,
       msg_time AS last_event, merchant_id AS last_merchant_id, amount AS last_amount
FROM judged_feed WHERE reject_reason IS NULL
WINDOW u AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    u ORDER BY msg_time DESC, topic DESC, msg_partition DESC, msg_offset DESC
) = 1
