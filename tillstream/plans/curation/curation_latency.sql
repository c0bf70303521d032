-- uses: transactions
WITH days AS (
    SELECT (structured_at AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS n,
           list_sort(list((epoch_us(structured_at) - epoch_us(event_time)) / 1e6)) AS waits
    FROM transactions WHERE event_time IS NOT NULL GROUP BY run_date
)
SELECT run_date, n AS tx_count, waits[(50 * n + 99) // 100] AS p50_seconds,
       waits[(95 * n + 99) // 100] AS p95_seconds, waits[n] AS max_seconds,
       len([w FOR w IN waits IF w > 3600]) AS overdue_count,
       len([w FOR w IN waits IF w < 0]) AS future_count
FROM days
