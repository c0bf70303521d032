-- uses: current_orders
SELECT * EXCLUDE (insert_id) FROM current_orders
