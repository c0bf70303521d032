-- Writes to active sessions whose value is a JSON object, and whether each is its key's last.
WITH writes AS (
    SELECT *, try_cast(session_value AS JSON) AS doc,
           row_number() OVER (PARTITION BY session_key ORDER BY written_at DESC, write_id DESC) = 1
               AS is_last
    FROM session_writes WHERE starts_with(session_key, 'session:active:')
), fields AS (
    SELECT *, list_transform(
        ['ip_address', 'device_id', 'items_in_cart'],
        lambda key: if(json_type(json_extract(doc, key)) = 'VARCHAR', doc ->> key, NULL)) AS texts
    FROM writes WHERE json_type(doc) = 'OBJECT'
)
SELECT session_key[16:] AS customer_id, written_at, is_last,
       texts[1] AS ip_address, texts[2] AS device_id,
       coalesce([item ->> '$' FOR item IN json_extract(try_cast(texts[3] AS JSON), '$[*]')
                 IF json_type(item) = 'VARCHAR'], []) AS cart
FROM fields
