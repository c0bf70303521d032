-- uses: linked_account_rings, risks, transactions, amount_anomalies
SELECT ring_id, ring_size, max(risk_score) AS max_risk,
       count(DISTINCT customer_id) FILTER (risk_score >= 0.8) AS risky_members,
       count(raw_ref_id) AS tx_count, sum(if(isfinite(t.amount), t.amount, 0)) AS total_amount,
       count(z_score) AS anomaly_count
FROM linked_account_rings
LEFT JOIN risks USING (customer_id)
LEFT JOIN transactions t ON t.user_id = customer_id
LEFT JOIN amount_anomalies USING (raw_ref_id)
GROUP BY ring_id, ring_size
