-- uses: flat_documents
SELECT * FROM flat_documents
WHERE order_id IS NOT NULL
QUALIFY insert_id = max(insert_id) OVER (PARTITION BY order_id)
