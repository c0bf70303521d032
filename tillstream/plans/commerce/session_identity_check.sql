-- uses: decoded_writes
SELECT customer_id, ip_address, device_id,
       if(ip_address <> '', EXISTS (
           FROM account_accesses a
           WHERE a.customer_id = s.customer_id AND a.ip_address = s.ip_address
       ), NULL) AS ip_known,
       if(device_id <> '', EXISTS (
           FROM account_accesses a
           WHERE a.customer_id = s.customer_id AND a.hardware_id = s.device_id
       ), NULL) AS device_known,
       if(ip_address <> '', count(*) OVER (PARTITION BY ip_address) - 1, NULL)
           AS other_sessions_on_ip
FROM decoded_writes s WHERE is_last
