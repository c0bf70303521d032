WITH items AS (
    SELECT l_orderkey AS o_orderkey, list(
        {'sku': l_partkey::VARCHAR, 'quantity': try_cast(trunc(l_quantity) AS BIGINT),
         'price': l_extendedprice / nullif(l_quantity, 0)}
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST,
                 l_extendedprice NULLS FIRST) AS items
    FROM lineitem GROUP BY l_orderkey
)
SELECT o_orderkey::VARCHAR AS order_id, o_custkey::VARCHAR AS customer_id,
       {'amount': o_totalprice, 'currency': 'USD', 'payment_method': NULL::VARCHAR} AS txn,
       coalesce(items, []) AS line_items,
       {'created_at': strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S'),
        'fulfillment_warehouse': NULL::VARCHAR} AS metadata
FROM orders LEFT JOIN items USING (o_orderkey)
