-- uses: streamed_payments
SELECT user_id, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS tx_count,
       sum(if(isfinite(amount), amount, 0)) AS total_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM streamed_payments)
GROUP BY user_id, window_start
HAVING tx_count >= 3
