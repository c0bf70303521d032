-- uses: legacy_rows
SELECT row_number() OVER (ORDER BY landed_at, source_topic, raw_payload NULLS FIRST) - 1 AS ordinal,
       md5(ordinal || tail) AS raw_ref_id, source_topic, landed_at
FROM legacy_rows
