WITH cut AS (
    SELECT line_no, csv_line, regexp_extract(
        csv_line, '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 4) || '("(?:[^"]|"")*"|[^,"]*)$',
        ['a', 'b', 'c', 'd', 'e']) AS s
    FROM history_lines
), fields AS (
    SELECT *, [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
               FOR x IN [s.a, s.b, s.c, s.d, s.e]] AS f
    FROM cut
), judged AS (
    SELECT *, try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS moment,
           strftime(moment, '%Y-%m-%d %H:%M:%S') = f[5] AND (f[4] IS NULL
               OR regexp_full_match(f[4], '-?inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS ok
    FROM fields
)
SELECT line_no,
       CASE WHEN csv_line = 'raw_ref_id,user_id,merchant_id,amount,structured_at' THEN 'header'
            WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
       if(ok, f[1], NULL) AS raw_ref_id, if(ok, f[2], NULL) AS user_id,
       if(ok, f[3], NULL) AS merchant_id, if(ok, try_cast(f[4] AS DOUBLE), NULL) AS amount,
       if(ok, moment AT TIME ZONE 'UTC', NULL) AS structured_at
FROM judged
