-- Who used which identifier, and how many customers used it in all.
SELECT *, count(*) OVER (PARTITION BY kind, identifier) AS customer_count
FROM (
    SELECT 'IPAddress' AS kind, ip_address AS identifier, customer_id FROM account_accesses
    UNION SELECT 'Device', hardware_id, customer_id FROM account_accesses
)
WHERE customer_id IS NOT NULL AND identifier <> ''
