-- Orders without an account, lines without an order, lines without a product.
WITH orders AS (SELECT DISTINCT * FROM web_orders),
counts AS (
    SELECT 'order_customer' AS relation,
           (SELECT count(*) FROM orders o WHERE NOT EXISTS (SELECT 1 FROM web_accounts a WHERE a.customer_id = o.customer_id)) AS n
    UNION ALL
    SELECT 'line_order',
           (SELECT count(*) FROM web_order_lines l WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = l.order_id))
    UNION ALL
    SELECT 'line_product',
           (SELECT count(*) FROM web_order_lines l WHERE NOT EXISTS (SELECT 1 FROM web_products p WHERE p.product_id = l.product_id))
)
SELECT relation, CAST(n AS BIGINT) AS orphan_rows, n = 0 AS passed FROM counts
