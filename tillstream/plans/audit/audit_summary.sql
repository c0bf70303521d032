-- uses: transactions, amount_anomalies, transaction_velocity
SELECT coalesce(t.user_id, 'Unknown') AS user_id, count(*) AS tx_count,
       sum(if(isfinite(t.amount), t.amount, 0)) AS total_amount,
       count(DISTINCT merchant_id) FILTER (merchant_id NOT IN ('Unknown', 'None'))
           AS merchant_count,
       count(z_score) AS anomaly_count, count(*) FILTER (high_velocity) AS high_velocity_count,
       count(*) FILTER (coalesce(t.user_id, 'Unknown') = 'Unknown'
           OR coalesce(merchant_id, 'Unknown') = 'Unknown' OR t.amount = 0) AS defaulted_count
FROM transactions t
LEFT JOIN amount_anomalies USING (raw_ref_id)
LEFT JOIN transaction_velocity USING (raw_ref_id)
GROUP BY 1
