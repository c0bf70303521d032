-- uses: messages, judged_payloads
SELECT *, raw_ref_id IN (SELECT raw_ref_id FROM tx_history) AS curated
FROM messages
JOIN judged_payloads ON source_topic = payload_topic AND raw_payload IS NOT DISTINCT FROM text
