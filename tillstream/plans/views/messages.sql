-- One row per landed message: its first landing.
SELECT *, count(*) OVER (PARTITION BY raw_ref_id) AS landings
FROM (
    SELECT *, md5(concat_ws('_', source_topic, source_partition, source_offset,
                            coalesce(raw_payload, 'None'))) AS raw_ref_id
    FROM landing_zone
)
QUALIFY row_number() OVER (PARTITION BY raw_ref_id ORDER BY landed_at) = 1
