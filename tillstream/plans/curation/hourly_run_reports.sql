-- uses: judged_messages
SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS landing_hour, count(*) AS message_count,
       count(*) FILTER (NOT curated) AS pending_count,
       count(*) FILTER (NOT curated AND reject_reason IS NULL) AS accepted_count,
       pending_count - accepted_count AS rejected_count,
       CASE WHEN pending_count = 0 THEN 'nothing_new'
            WHEN accepted_count = 0 THEN 'nothing_parsed' ELSE 'success' END AS outcome
FROM judged_messages GROUP BY landing_hour
