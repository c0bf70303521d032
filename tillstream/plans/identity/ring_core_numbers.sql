-- uses: steps, linked_account_rings
-- For each k, drop the links of customers with fewer than k, once for every member of the ring.
WITH RECURSIVE degrees AS (
    SELECT *, count(*) OVER (PARTITION BY here) AS link_count,
           least(link_count, count(*) OVER (PARTITION BY there)) AS most
    FROM steps
), peeled AS (
    SELECT here, there, link_count, unnest(range(1, most + 1)) AS k, ring_size AS passes_left
    FROM degrees JOIN linked_account_rings ON customer_id = here
    UNION ALL
    SELECT here, there, link_count, k, passes_left - 1 FROM peeled
    WHERE passes_left > 0
    QUALIFY count(*) OVER (PARTITION BY k, here) >= k AND count(*) OVER (PARTITION BY k, there) >= k
)
SELECT here AS customer_id, link_count, max(k)::INTEGER AS core_number
FROM peeled WHERE passes_left = 0 GROUP BY here, link_count
