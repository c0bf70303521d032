-- uses: curate_increment
WITH judged AS (
    SELECT user_id, if(isfinite(amount), amount, NULL) AS x,
           user_id NOT IN ('Unknown', 'None') AS known,
           count(x) OVER u >= 5 AND min(x) OVER u < max(x) OVER u
               AND abs(x - avg(x) OVER u) >= 3 * stddev_samp(x) OVER u AS anomalous,
           count(*) OVER (u ORDER BY epoch_us(event_time) RANGE 3600000000 PRECEDING) >= 3 AS fast
    FROM curate_increment
    WINDOW u AS (PARTITION BY user_id)
)
SELECT user_id, count(*) AS tx_count, coalesce(sum(x), 0) AS total_amount,
       count(*) FILTER (known AND anomalous) AS anomaly_count,
       count(*) FILTER (known AND fast) AS high_velocity_count
FROM judged GROUP BY user_id
