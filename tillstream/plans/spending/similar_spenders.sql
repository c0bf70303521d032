-- uses: transaction_graph_edges
WITH visits AS (
    SELECT user_id, merchant_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM transaction_graph_edges
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_merchants,
       shared_merchants / (a.size + b.size - shared_merchants) AS similarity
FROM visits a JOIN visits b ON a.merchant_id = b.merchant_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.7
