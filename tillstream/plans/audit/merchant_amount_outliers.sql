-- uses: transactions
WITH centred AS (
    SELECT raw_ref_id, merchant_id, amount, median(amount) OVER m AS median_amount
    FROM transactions
    WHERE isfinite(amount) AND merchant_id NOT IN ('Unknown', 'None')
    WINDOW m AS (PARTITION BY merchant_id)
    QUALIFY count(*) OVER m >= 20
)
SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY merchant_id) AS median_deviation,
       0.6745 * (amount - median_amount) / median_deviation AS score
FROM centred
QUALIFY median_deviation > 0 AND abs(score) > 3.5
