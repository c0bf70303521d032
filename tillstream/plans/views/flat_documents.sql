-- Every inserted order document, flattened.
SELECT insert_id, order_id, customer_id, txn.amount, txn.currency, txn.payment_method, line_items,
       CASE WHEN regexp_full_match(metadata.created_at,
                                   '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(metadata.created_at AS TIMESTAMP) AT TIME ZONE 'UTC' END AS created_at,
       metadata.fulfillment_warehouse AS warehouse
FROM order_documents
