-- Per order status and window flag: orders, buyers, observed value, incompletely priced orders.
WITH orders AS (SELECT DISTINCT * FROM web_orders),
lines AS (
    SELECT order_id,
           sum(quantity * CAST(unit_price AS DOUBLE) - CAST(discount_amount AS DOUBLE)) AS observed,
           count(*) FILTER (WHERE unit_price IS NULL) AS missing,
           count(*) AS n
    FROM web_order_lines GROUP BY order_id
),
audited AS (
    SELECT o.*, l.observed,
           coalesce(l.missing = 0 AND l.n IS NOT NULL, false) AS complete_price,
           coalesce(o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2026-01-01', false) AS in_window
    FROM orders o LEFT JOIN lines l USING (order_id)
)
SELECT status, in_window,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       coalesce(sum(observed), 0.0) AS observed_partial_merchandise,
       CAST(count(*) FILTER (WHERE NOT complete_price) AS BIGINT) AS missing_price_orders
FROM audited GROUP BY status, in_window
