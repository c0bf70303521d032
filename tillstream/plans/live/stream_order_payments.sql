-- uses: flat_documents
SELECT DISTINCT insert_id, raw_ref_id, order_id
FROM flat_documents o
LEFT JOIN tx_history t ON user_id = customer_id AND t.amount = o.amount AND isfinite(t.amount)
    AND abs(epoch_us(event_time) - epoch_us(created_at)) <= 600000000
