-- uses: legacy_rows, judged_payloads
SELECT * FROM legacy_rows
JOIN judged_payloads ON source_topic = payload_topic AND raw_payload = text
WHERE reject_reason IS NULL
