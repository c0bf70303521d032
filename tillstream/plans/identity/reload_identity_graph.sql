SELECT 'ACCESSED_FROM' AS edge_type, customer_id AS src, ip_address AS dst, accessed_at
FROM account_accesses WHERE customer_id IS NOT NULL AND ip_address <> ''
UNION
SELECT 'REGISTERED_DEVICE', customer_id, hardware_id, NULL
FROM account_accesses WHERE customer_id IS NOT NULL AND hardware_id <> ''
