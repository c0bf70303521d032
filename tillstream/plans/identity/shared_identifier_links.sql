-- uses: identifier_uses
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
       count(*) FILTER (kind = 'IPAddress') AS shared_ips,
       count(*) FILTER (kind = 'Device') AS shared_devices
FROM identifier_uses a JOIN identifier_uses b USING (kind, identifier)
WHERE a.customer_count <= 20 AND a.customer_id < b.customer_id
GROUP BY ALL
