-- uses: transactions
WITH days AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS tx_date, merchant_id, count(*) AS tx_count,
           sum(if(isfinite(amount), amount, 0)) AS total_amount
    FROM transactions
    WHERE event_time IS NOT NULL AND merchant_id NOT IN ('Unknown', 'None')
    GROUP BY ALL
)
SELECT tx_date, row_number() OVER (d ORDER BY tx_count DESC, merchant_id)::INTEGER AS place,
       merchant_id, tx_count, total_amount, tx_count / sum(tx_count) OVER d AS tx_share
FROM days
WINDOW d AS (PARTITION BY tx_date)
QUALIFY place <= 10
