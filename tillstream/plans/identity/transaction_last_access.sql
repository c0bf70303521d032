-- uses: timed_payments
SELECT raw_ref_id, user_id, access_id, ip_address, hardware_id,
       (epoch_us(event_time) - epoch_us(accessed_at)) / 1e6 AS age_seconds
FROM timed_payments
ASOF LEFT JOIN (
    SELECT * FROM account_accesses WHERE accessed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, accessed_at ORDER BY access_id DESC) = 1
) ON user_id = customer_id AND event_time >= accessed_at
