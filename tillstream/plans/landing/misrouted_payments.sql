-- uses: judged_messages, judged_payloads
SELECT raw_ref_id, source_topic AS topic, m.shape AS curated_shape,
       p.shape, p.user_id, p.merchant_id, p.amount
FROM judged_messages m JOIN judged_payloads p ON p.text = m.text AND p.payload_topic = ''
WHERE m.reject_reason IS NULL AND m.user_id = 'Unknown'
  AND p.reject_reason IS NULL AND p.user_id <> 'Unknown'
