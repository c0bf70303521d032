-- uses: risks, steps, linked_account_rings
WITH RECURSIVE walks AS (
    SELECT customer_id, 0 AS hops, customer_id AS nearest_risky_id
    FROM risks WHERE risk_score >= 0.8
    UNION
    SELECT there, hops + 1, nearest_risky_id
    FROM walks JOIN steps ON here = customer_id JOIN linked_account_rings USING (customer_id)
    WHERE hops + 1 < ring_size
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY hops, nearest_risky_id) = 1
