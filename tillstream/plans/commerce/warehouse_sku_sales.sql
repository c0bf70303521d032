-- uses: order_lines
SELECT coalesce(warehouse, 'Unknown') AS warehouse, coalesce(currency, 'Unknown') AS currency, sku,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       sum(quantity * price) AS revenue
FROM order_lines
WHERE sku IS NOT NULL AND quantity IS NOT NULL AND isfinite(price)
GROUP BY 1, 2, 3
