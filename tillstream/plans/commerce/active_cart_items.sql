-- uses: decoded_writes, order_lines
WITH prices AS (
    SELECT sku, first(price ORDER BY insert_id DESC, price DESC) AS last_price
    FROM order_lines WHERE isfinite(price) GROUP BY sku
)
SELECT sku, count(DISTINCT customer_id) AS session_count, count(*) AS units, last_price,
       units * last_price AS cart_value
FROM (SELECT customer_id, unnest(cart) AS sku FROM decoded_writes WHERE is_last)
LEFT JOIN prices USING (sku)
GROUP BY sku, last_price
