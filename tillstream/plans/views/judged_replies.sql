-- uses: clean_replies, json_documents
SELECT *,
       CASE data_mode WHEN 'Graph (Neo4j)' THEN 'graph'
                      WHEN 'Document (MongoDB)' THEN 'document' ELSE 'keyvalue' END AS shape,
       CASE shape
           WHEN 'graph' THEN ['payload.start.id', 'payload.end.id', 'payload.properties.amount']
           WHEN 'document' THEN ['user.id', 'merchant.name', 'amount', 'tx_id']
           ELSE ['user_id', 'merchant_id', 'amount'] END AS paths,
       list_transform(paths, lambda p: m['/' || replace(p, '.', '/')]) AS fields,
       CASE WHEN m IS NULL THEN 'not valid JSON'
            WHEN m[''].type <> 'object' THEN 'not a JSON object'
            WHEN list_count(fields) < len(fields)
                THEN 'missing ' || list_filter(paths, lambda p, i: fields[i] IS NULL)[1]
            WHEN fields[3].number IS NULL THEN 'the amount is not a number' END AS error_message
FROM clean_replies LEFT JOIN json_documents USING (text)
