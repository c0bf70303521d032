-- uses: judged_messages
SELECT count(*) AS pending_count, count(*) FILTER (reject_reason IS NULL) AS accepted_count,
       count(reject_reason) AS rejected_count,
       CASE WHEN pending_count = 0 THEN 'nothing_new'
            WHEN accepted_count = 0 THEN 'nothing_parsed' ELSE 'success' END AS outcome
FROM judged_messages WHERE NOT curated
