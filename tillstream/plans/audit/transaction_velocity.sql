-- uses: timed_payments
SELECT raw_ref_id, user_id, event_time, count(*) OVER h AS hour_count,
       sum(if(isfinite(amount), amount, 0)) OVER h AS hour_amount, hour_count >= 3 AS high_velocity
FROM timed_payments
WINDOW h AS (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 3600000000 PRECEDING)
