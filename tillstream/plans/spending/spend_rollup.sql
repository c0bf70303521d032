-- uses: transactions
SELECT ['day_shape', 'day', 'shape', 'total'][grouping(day, kind) + 1] AS grain,
       coalesce(day, 'all') AS tx_day, coalesce(kind, 'all') AS shape, count(*) AS tx_count,
       count(DISTINCT user_id) FILTER (user_id NOT IN ('Unknown', 'None')) AS user_count,
       sum(if(isfinite(amount), amount, 0)) AS total_amount
FROM (
    SELECT user_id, amount, coalesce(shape, 'unknown') AS kind,
           coalesce(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d'), 'undated') AS day
    FROM transactions
)
GROUP BY CUBE (day, kind)
HAVING tx_count > 0
