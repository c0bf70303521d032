-- uses: transactions
WITH names AS (
    SELECT merchant_id, count(*) AS tx_count,
           [if(c BETWEEN 'A' AND 'Z', lower(c), c)
            FOR c IN regexp_extract_all(merchant_id, '[A-Za-z0-9]|[^\x00-\x7f]')] AS form
    FROM transactions WHERE merchant_id NOT IN ('Unknown', 'None')
    GROUP BY merchant_id
), close AS (
    -- One edit leaves the first or the last four of eight code points alone.
    SELECT a.merchant_id, a.tx_count, b.merchant_id AS preferred_name,
           b.tx_count AS preferred_count, (a.form <> b.form)::INTEGER AS edit_distance
    FROM names a JOIN names b ON a.form[:4] = b.form[:4] OR a.form[-4:] = b.form[-4:]
    WHERE len(a.form) >= 8 AND len(b.form) >= 8 AND abs(len(a.form) - len(b.form)) <= 1
      AND list_bool_or([
          a.form[:i - 1] = b.form[:i - 1] AND (a.form[i + 1:] = b.form[i + 1:]
              OR a.form[i:] = b.form[i + 1:] OR a.form[i + 1:] = b.form[i:])
          FOR i IN range(1, len(a.form) + 2)])
)
SELECT * FROM close
QUALIFY preferred_name <> merchant_id AND row_number() OVER (
    PARTITION BY merchant_id ORDER BY preferred_count DESC, preferred_name
) = 1
