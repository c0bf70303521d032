-- uses: linked_account_rings
WITH RECURSIVE early AS (
    SELECT * FROM (
        SELECT DISTINCT customer_id, unnest(['ip ' || nullif(ip_address, ''),
                                             'device ' || nullif(hardware_id, '')]) AS identifier
        FROM account_accesses
        WHERE customer_id IS NOT NULL AND accessed_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    )
    WHERE identifier IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY identifier) BETWEEN 2 AND 20
), early_reach AS (
    SELECT customer_id, customer_id AS member FROM early
    UNION
    SELECT r.customer_id, b.customer_id
    FROM early_reach r JOIN early a ON a.customer_id = member JOIN early b USING (identifier)
), stored AS (
    SELECT customer_id, min(member) AS old_ring_id, count(*) AS old_ring_size
    FROM early_reach GROUP BY customer_id
)
SELECT customer_id, old_ring_id, old_ring_size, ring_id AS new_ring_id, ring_size AS new_ring_size
FROM stored FULL JOIN linked_account_rings USING (customer_id)
WHERE old_ring_id IS DISTINCT FROM ring_id OR old_ring_size IS DISTINCT FROM ring_size
