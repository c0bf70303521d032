-- uses: steps
WITH RECURSIVE reach AS (
    SELECT here AS customer_id, here AS member FROM steps
    UNION
    SELECT customer_id, there FROM reach JOIN steps ON here = member
)
SELECT customer_id, min(member) AS ring_id, count(*) AS ring_size FROM reach GROUP BY customer_id
