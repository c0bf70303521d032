-- uses: transactions
SELECT raw_ref_id, user_id, amount, avg(amount) OVER u AS user_mean,
       stddev_samp(amount) OVER u AS user_stddev, (amount - user_mean) / user_stddev AS z_score
FROM transactions
WHERE isfinite(amount) AND user_id NOT IN ('Unknown', 'None')
WINDOW u AS (PARTITION BY user_id)
QUALIFY count(*) OVER u >= 5 AND min(amount) OVER u < max(amount) OVER u AND abs(z_score) >= 3
