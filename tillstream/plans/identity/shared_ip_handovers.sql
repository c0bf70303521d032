SELECT access_id, ip_address, customer_id, lag(customer_id) OVER ip AS previous_customer_id,
       (epoch_us(accessed_at) - epoch_us(lag(accessed_at) OVER ip)) / 1e6 AS gap_seconds,
       coalesce(hardware_id <> '' AND hardware_id = lag(hardware_id) OVER ip, false) AS same_device
FROM (SELECT DISTINCT * FROM account_accesses)
WHERE customer_id IS NOT NULL AND accessed_at IS NOT NULL AND ip_address <> ''
WINDOW ip AS (PARTITION BY ip_address ORDER BY accessed_at, access_id)
QUALIFY previous_customer_id <> customer_id AND gap_seconds <= 300
