-- uses: current_orders
SELECT * EXCLUDE (line), line.sku, line.quantity, line.price
FROM (SELECT *, unnest(line_items) AS line FROM current_orders)
