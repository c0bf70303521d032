-- uses: identifier_uses
SELECT DISTINCT kind, identifier, customer_count FROM identifier_uses WHERE customer_count > 20
