-- uses: messages
SELECT row_number() OVER (ORDER BY landed_at, raw_ref_id)::INTEGER AS row_no,
       raw_ref_id, source_topic, raw_payload, landed_at
FROM messages ANTI JOIN tx_history USING (raw_ref_id)
QUALIFY row_no <= 10
