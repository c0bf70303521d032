-- uses: messages, json_members
SELECT source_topic, array_to_string(path, '.') AS json_path, type AS json_type,
       count(DISTINCT raw_ref_id) AS message_count,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM messages JOIN json_members ON raw_payload = text
WHERE len(path) > 0
GROUP BY ALL
