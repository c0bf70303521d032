-- The older landing rows, each with the text that follows its number in a fingerprint.
SELECT *, concat_ws('_', '', source_topic, coalesce(raw_payload, 'None'), strftime(
    landed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'
) || if(epoch_us(landed_at) % 1000000 = 0, '', strftime(landed_at, '.%f'))) AS tail
FROM legacy_landing
