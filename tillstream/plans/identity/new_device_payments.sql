-- uses: timed_payments
WITH debuts AS (
    SELECT customer_id AS user_id, hardware_id, min(accessed_at) AS debut
    FROM account_accesses WHERE hardware_id <> ''
    GROUP BY customer_id, hardware_id
    QUALIFY debut > min(debut) OVER (PARTITION BY customer_id)
)
SELECT raw_ref_id, user_id, amount, event_time, hardware_id,
       (epoch_us(event_time) - epoch_us(debut)) / 1e6 AS device_age_seconds
FROM timed_payments JOIN debuts USING (user_id)
WHERE device_age_seconds BETWEEN 0 AND 3600
QUALIFY row_number() OVER (PARTITION BY raw_ref_id ORDER BY debut DESC, hardware_id DESC) = 1
