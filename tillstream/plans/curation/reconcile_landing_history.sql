-- uses: judged_messages
SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landing_date, source_topic,
       count(*) AS message_count, sum(landings - 1)::BIGINT AS repeated_landings,
       count(appends) AS curated_count, coalesce(sum(appends - 1), 0)::BIGINT AS repeated_appends,
       count(*) FILTER (NOT curated AND reject_reason IS NULL) AS pending_count,
       count(reject_reason) FILTER (NOT curated) AS rejected_count,
       coalesce(sum(amount) FILTER (NOT curated AND reject_reason IS NULL AND isfinite(amount)), 0)
           AS pending_amount
FROM judged_messages
LEFT JOIN (SELECT raw_ref_id, count(*) AS appends FROM tx_history GROUP BY ALL) USING (raw_ref_id)
GROUP BY landing_date, source_topic
