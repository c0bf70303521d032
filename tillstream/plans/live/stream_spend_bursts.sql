-- uses: streamed_payments
WITH marked AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER u) > 600000000 AS opens
    FROM streamed_payments WINDOW u AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS burst
    FROM marked
)
SELECT user_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS tx_count,
       sum(if(isfinite(amount), amount, 0)) AS total_amount
FROM numbered GROUP BY user_id, burst
HAVING tx_count >= 3
