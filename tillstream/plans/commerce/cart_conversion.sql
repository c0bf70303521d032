-- uses: decoded_writes, order_lines
SELECT c.sku, count(DISTINCT c.customer_id) AS cart_customers,
       count(DISTINCT o.customer_id) AS buying_customers,
       buying_customers / cart_customers AS conversion
FROM (SELECT customer_id, written_at, unnest(cart) AS sku FROM decoded_writes) c
LEFT JOIN order_lines o ON o.sku = c.sku AND o.customer_id = c.customer_id
    AND epoch_us(created_at) - epoch_us(written_at) BETWEEN 0 AND 86400000000
GROUP BY c.sku
