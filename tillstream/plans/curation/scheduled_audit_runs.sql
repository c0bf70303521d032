-- uses: judged_messages, recorded_reviews
WITH judged AS (
    SELECT run_hour, user_id, raw_ref_id, if(isfinite(amount), amount, NULL) AS x,
           user_id NOT IN ('Unknown', 'None') AS known,
           count(x) OVER u >= 5 AND min(x) OVER u < max(x) OVER u
               AND abs(x - avg(x) OVER u) >= 3 * stddev_samp(x) OVER u AS anomalous,
           count(*) OVER (u ORDER BY epoch_us(event_time) RANGE 3600000000 PRECEDING) >= 3 AS fast,
           (row_number() OVER (u ORDER BY raw_ref_id) - 1) // 10 AS batch_no
    FROM (SELECT *, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS run_hour
          FROM judged_messages WHERE reject_reason IS NULL AND NOT curated)
    WINDOW u AS (PARTITION BY run_hour, user_id)
), batches AS (
    SELECT run_hour, user_id, batch_no, count(*)::INTEGER AS tx_count,
           count(*) FILTER (known AND anomalous) AS anomaly_count,
           count(*) FILTER (known AND fast) AS high_velocity_count,
           md5(string_agg(raw_ref_id, '_' ORDER BY raw_ref_id)) AS batch_ref
    FROM judged GROUP BY run_hour, user_id, batch_no
)
SELECT batches.*, if(summary IS NULL, 'skipped', 'done') AS status, summary,
       if(summary IS NULL, coalesce(failure, 'no call was recorded'), NULL) AS error_text
FROM batches LEFT JOIN recorded_reviews USING (batch_ref)
