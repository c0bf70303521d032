-- uses: payloads, clean_replies
-- Every value of every valid JSON text, by its path of keys, and how it reads as id and amount.
WITH RECURSIVE texts AS (
    SELECT text, regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g') AS bare
    FROM (SELECT text FROM payloads UNION SELECT text FROM clean_replies)
), members AS (
    -- DuckDB would also take trailing commas and other spellings of NaN and Infinity.
    SELECT text, []::VARCHAR[] AS path, text::JSON AS value
    FROM texts
    WHERE json_valid(text)
      AND NOT regexp_matches(regexp_replace(bare, 'NaN|Infinity', '0', 'g'),
                             '(?i),\s*[}\]]|nan|inf')
    UNION ALL
    SELECT text, list_append(path, keys[i]), vals[i]
    FROM (
        SELECT text, path, json_keys(value) AS keys, json_extract(value, '$.*') AS vals,
               generate_subscripts(json_keys(value), 1) AS i
        FROM members WHERE json_type(value) = 'OBJECT'
    )
    WHERE NOT list_contains(keys[i + 1:], keys[i])
), typed AS (
    SELECT text, path, value ->> '$' AS content,
           CASE json_type(value)
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type,
           regexp_replace(content, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed
    FROM members
)
SELECT text, path, type,
       CASE type WHEN 'null' THEN 'None'
                 WHEN 'boolean' THEN if(content = 'true', 'True', 'False')
                 ELSE content END AS shown,
       CASE WHEN type = 'boolean' THEN if(content = 'true', 1, 0)
            WHEN type IN ('number', 'string') AND regexp_full_match(
                trimmed,
                '(?i)[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?'
                || '|inf|infinity|nan)')
            THEN try_cast(replace(trimmed, '_', '') AS DOUBLE) END AS number
FROM typed
