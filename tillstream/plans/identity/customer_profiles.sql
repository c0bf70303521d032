-- uses: risks, transactions, current_orders, identifier_uses, decoded_writes
SELECT r.customer_id, risk_score, count(raw_ref_id) AS tx_count,
       sum(if(isfinite(amount), amount, 0)) AS tx_amount, max(event_time) AS last_payment_at,
       (SELECT count(*) FROM current_orders WHERE customer_id = r.customer_id) AS order_count,
       (SELECT count(*) FROM identifier_uses
        WHERE customer_id = r.customer_id AND kind = 'IPAddress') AS ip_count,
       (SELECT count(*) FROM identifier_uses
        WHERE customer_id = r.customer_id AND kind = 'Device') AS device_count,
       (SELECT len(cart)::INTEGER FROM decoded_writes
        WHERE customer_id = r.customer_id AND is_last) AS cart_size
FROM risks r LEFT JOIN transactions ON user_id = r.customer_id
GROUP BY r.customer_id, risk_score
