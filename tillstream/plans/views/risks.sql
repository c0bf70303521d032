-- Each listed customer's greatest valid risk score.
SELECT customer_id, max(risk_score) FILTER (risk_score BETWEEN 0 AND 1) AS risk_score
FROM account_holders
GROUP BY customer_id
