SELECT ip_address, time_bucket(INTERVAL 10 MINUTE, accessed_at) AS window_start,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT access_id) AS access_count
FROM account_accesses
WHERE customer_id IS NOT NULL AND accessed_at IS NOT NULL AND ip_address <> ''
GROUP BY ip_address, window_start
HAVING customer_count >= 3
