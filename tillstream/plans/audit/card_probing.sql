-- uses: timed_payments
SELECT big.raw_ref_id, big.user_id, big.amount, big.event_time,
       count(*) AS probe_count, min(probe.event_time) AS first_probe_at
FROM timed_payments big
JOIN timed_payments probe ON probe.user_id = big.user_id
    AND epoch_us(big.event_time) - epoch_us(probe.event_time) BETWEEN 1 AND 1800000000
WHERE isfinite(big.amount) AND big.amount >= 100 AND probe.amount > 0 AND probe.amount <= 2
GROUP BY ALL
HAVING probe_count >= 3
