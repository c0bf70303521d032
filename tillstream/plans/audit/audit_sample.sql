-- uses: transactions
SELECT raw_ref_id, run_date, shape, user_id, amount,
       count(*) OVER s / least(count(*) OVER s, 10) AS weight
FROM (
    SELECT * REPLACE (coalesce(shape, 'unknown') AS shape),
           (structured_at AT TIME ZONE 'UTC')::DATE AS run_date
    FROM transactions
)
WINDOW s AS (PARTITION BY run_date, shape)
QUALIFY row_number() OVER (s ORDER BY md5('audit_' || raw_ref_id), raw_ref_id) <= 10
