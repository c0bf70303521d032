-- uses: risks, steps
WITH risky AS (SELECT customer_id AS here FROM risks WHERE risk_score >= 0.8)
SELECT here AS customer_id, 'risky_account' AS reason FROM risky
UNION
SELECT there, 'linked_account' FROM steps JOIN risky USING (here) WHERE there NOT IN (FROM risky)
