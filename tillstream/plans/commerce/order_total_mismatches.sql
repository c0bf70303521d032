-- uses: current_orders, order_lines
WITH totals AS (
    SELECT order_id, count(*) AS lines,
           if(count(quantity) FILTER (isfinite(price)) = lines, sum(quantity * price), NULL)
               AS line_total
    FROM order_lines GROUP BY order_id
)
SELECT order_id,
       CASE WHEN lines IS NULL THEN 'no_lines'
            WHEN line_total IS NULL THEN 'bad_line'
            WHEN amount IS NULL OR NOT isfinite(amount) THEN 'no_amount'
            WHEN abs(amount - line_total) > 0.005 THEN 'mismatch' END AS problem,
       amount, line_total
FROM current_orders LEFT JOIN totals USING (order_id)
WHERE problem IS NOT NULL
