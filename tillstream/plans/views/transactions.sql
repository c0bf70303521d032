-- One row per payment: the first time that it was appended.
SELECT * FROM tx_history
QUALIFY row_number() OVER (PARTITION BY raw_ref_id ORDER BY structured_at) = 1
