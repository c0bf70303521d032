-- uses: legacy_payments
SELECT md5((row_number() OVER (PARTITION BY source_topic, raw_payload, landed_at) - 1) || tail)
           AS raw_ref_id,
       nullif(user_id, '') AS user_id, nullif(merchant_id, '') AS merchant_id,
       if(isnan(amount), NULL, amount) AS amount,
       TIMESTAMPTZ '2025-06-01 00:00:00+00' AS structured_at
FROM legacy_payments
