-- uses: feed
-- Every payload with each topic that it came on; landed ones also without any.
SELECT source_topic AS topic, raw_payload AS text FROM landing_zone
UNION SELECT '', raw_payload FROM landing_zone
UNION SELECT source_topic, raw_payload FROM legacy_landing
UNION SELECT topic, raw_payload FROM feed
