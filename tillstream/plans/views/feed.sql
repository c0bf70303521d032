-- The subscribed messages, decoded. Where that fails, the bytes are cut into UTF-8 sequences and
-- each malformed one becomes U+FFFD.
SELECT *, md5(concat_ws('_', topic, msg_partition, msg_offset,
                        coalesce(raw_payload, 'None'))) AS raw_ref_id
FROM (
    SELECT *, coalesce(try(decode(msg_value)), array_to_string([
        coalesce(try(decode(unhex(sequence))), chr(65533))
        FOR sequence IN regexp_extract_all(hex(msg_value),
            '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..')
    ], '')) AS raw_payload
    FROM topic_messages
    WHERE topic IN ('neo4j-tx-topic', 'mongo-tx-topic', 'redis-tx-topic')
)
