-- uses: transactions
SELECT user_id, merchant_id, count(*) AS tx_count,
       sum(if(isfinite(amount), amount, 0)) AS total_amount,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM transactions
WHERE user_id NOT IN ('Unknown', 'None') AND merchant_id NOT IN ('Unknown', 'None')
GROUP BY ALL
