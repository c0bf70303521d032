-- uses: timed_payments
SELECT raw_ref_id, lag(raw_ref_id) OVER same AS previous_ref_id, user_id, merchant_id, amount,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER same)) / 1e6 AS gap_seconds
FROM timed_payments
WHERE isfinite(amount) AND amount > 0 AND merchant_id NOT IN ('Unknown', 'None')
WINDOW same AS (PARTITION BY user_id, merchant_id, amount ORDER BY event_time, raw_ref_id)
QUALIFY gap_seconds <= 60
