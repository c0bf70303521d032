-- uses: transactions
WITH days AS (
    SELECT merchant_id, (event_time AT TIME ZONE 'UTC')::DATE AS tx_date, count(*) AS tx_count
    FROM transactions
    WHERE event_time IS NOT NULL AND merchant_id NOT IN ('Unknown', 'None')
    GROUP BY ALL
)
SELECT d.merchant_id, d.tx_date, d.tx_count,
       coalesce(sum(p.tx_count) FILTER (d.tx_date - p.tx_date BETWEEN 1 AND 7), 0)::BIGINT
           AS prior_count,
       7 * d.tx_count / nullif(prior_count, 0) AS ratio
FROM days d JOIN days p USING (merchant_id)
WHERE d.tx_count >= 10
GROUP BY d.merchant_id, d.tx_date, d.tx_count
HAVING 7 * d.tx_count >= 3 * prior_count AND d.tx_date - min(p.tx_date) >= 7
