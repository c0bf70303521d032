-- uses: transactions
SELECT raw_ref_id, user_id, amount, count(*) OVER b AS baseline_count,
       avg(amount) OVER b AS baseline_mean,
       (amount - baseline_mean) / stddev_samp(amount) OVER b AS z_score
FROM transactions
WHERE isfinite(amount) AND user_id NOT IN ('Unknown', 'None')
WINDOW b AS (PARTITION BY user_id ORDER BY epoch_us(structured_at)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 5 AND min(amount) OVER b < max(amount) OVER b AND abs(z_score) >= 3
