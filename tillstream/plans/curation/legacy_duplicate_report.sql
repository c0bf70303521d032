-- uses: legacy_payments, import_history_csv
SELECT user_id, merchant_id, amount, count(*) FILTER (side = 'landed') AS landed_count,
       count(*) FILTER (side = 'recorded') AS recorded_count,
       recorded_count - landed_count AS surplus
FROM (
    SELECT 'landed' AS side, user_id, merchant_id, amount FROM legacy_payments
    UNION ALL
    SELECT 'recorded', user_id, merchant_id, amount FROM import_history_csv WHERE status = 'ok'
)
WHERE isfinite(amount) AND user_id <> '' AND merchant_id <> ''
GROUP BY user_id, merchant_id, amount
HAVING surplus <> 0
