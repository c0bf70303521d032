-- uses: risks, identifier_uses
SELECT 'Customer' AS vertex_label, id AS vertex_id,
       (SELECT min(holder_name) FROM account_holders WHERE customer_id = id) AS holder_name,
       (SELECT risk_score FROM risks WHERE customer_id = id) AS risk_score,
       (SELECT count(*) FROM identifier_uses WHERE customer_id = id) AS neighbour_count
FROM (SELECT customer_id AS id FROM account_holders UNION SELECT customer_id FROM account_accesses)
WHERE id IS NOT NULL
UNION ALL
SELECT 'IPAddress', ip_address, NULL, NULL, count(DISTINCT customer_id)
FROM account_accesses WHERE ip_address <> '' GROUP BY ip_address
UNION ALL
SELECT 'Device', hardware_id, NULL, NULL, count(DISTINCT customer_id)
FROM account_accesses WHERE hardware_id <> '' GROUP BY hardware_id
