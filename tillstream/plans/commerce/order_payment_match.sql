-- uses: current_orders, transactions
SELECT order_id, count(raw_ref_id) OVER (PARTITION BY order_id) AS candidate_count, raw_ref_id,
       (epoch_us(event_time) - epoch_us(created_at)) / 1e6 AS delay_seconds
FROM current_orders o
LEFT JOIN transactions t ON user_id = customer_id AND t.amount = o.amount AND isfinite(t.amount)
    AND abs(epoch_us(event_time) - epoch_us(created_at)) <= 600000000
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY abs(delay_seconds), raw_ref_id) = 1
