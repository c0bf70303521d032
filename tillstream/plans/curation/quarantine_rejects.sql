-- uses: judged_messages
SELECT raw_ref_id, source_topic, raw_payload, reject_reason
FROM judged_messages WHERE reject_reason IS NOT NULL
