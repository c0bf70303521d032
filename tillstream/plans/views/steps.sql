-- uses: shared_identifier_links
SELECT customer_a AS here, customer_b AS there FROM shared_identifier_links
UNION ALL SELECT customer_b, customer_a FROM shared_identifier_links
