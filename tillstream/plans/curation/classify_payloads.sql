-- uses: judged_messages
SELECT raw_ref_id, source_topic, landed_at, event_time, json_kind, shape FROM judged_messages
