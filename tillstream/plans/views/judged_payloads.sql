-- uses: payloads, json_documents
WITH shaped AS (
    SELECT topic, text, m,
           CASE WHEN m IS NULL THEN 'invalid'
                WHEN m[''].type = 'object' THEN 'object' ELSE 'not_object' END AS json_kind,
           CASE WHEN json_kind <> 'object' THEN NULL
                WHEN topic = 'neo4j-tx-topic' OR m['/payload'] IS NOT NULL THEN 'graph'
                WHEN topic = 'mongo-tx-topic' OR m['/tx_id'] IS NOT NULL THEN 'document'
                ELSE 'keyvalue' END AS shape,
           if(m['/payload'] IS NULL, '', '/payload') AS edge
    FROM payloads LEFT JOIN json_documents USING (text)
), located AS (
    SELECT *, CASE shape
        WHEN 'graph' THEN
            [m[edge || '/start/id'], m[edge || '/end/id'], m[edge || '/properties/amount']]
        WHEN 'document' THEN
            [coalesce(m['/user/id'], m['/user_id']),
             coalesce(m['/merchant/name'], m['/merchant_id']), m['/amount']]
        ELSE [m['/user_id'], m['/merchant_id'], m['/amount']] END AS fields,
        CASE shape
        WHEN 'graph' THEN
            [m[edge], m[edge || '/start'], m[edge || '/end'], m[edge || '/properties']]
        WHEN 'document' THEN [m['/user'], m['/merchant']] END AS containers
    FROM shaped
)
SELECT topic AS payload_topic, text, json_kind, shape,
       coalesce(fields[1].shown, 'Unknown') AS user_id,
       coalesce(fields[2].shown, 'Unknown') AS merchant_id,
       if(fields[3] IS NULL, 0, fields[3].number) AS amount,
       if(m['/tx_id'].type = 'string', m['/tx_id'].shown, NULL) AS tx_id,
       CASE WHEN json_kind = 'invalid' THEN 'invalid_json'
            WHEN json_kind = 'not_object' THEN 'not_object'
            WHEN len(list_filter(containers, lambda c: c.type <> 'object')) > 0 THEN 'bad_container'
            WHEN amount IS NULL THEN 'bad_amount' END AS reject_reason
FROM located
