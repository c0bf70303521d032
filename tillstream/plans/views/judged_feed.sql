-- uses: feed, judged_payloads
SELECT * FROM feed
JOIN judged_payloads ON topic = payload_topic AND raw_payload IS NOT DISTINCT FROM text
