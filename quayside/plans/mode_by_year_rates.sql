-- Plain late rate per order year and shipping mode over eligible orders.
WITH orders AS (
    SELECT order_id,
           min(regexp_replace(shipping_mode, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS shipping_mode,
           min(regexp_replace(delivery_status, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS delivery_status,
           min(year(strptime(regexp_replace(order_date, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%m/%d/%Y %H:%M'))) AS order_year
    FROM shipment_lines GROUP BY order_id
)
SELECT CAST(order_year AS INTEGER) AS order_year,
       shipping_mode,
       CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS BIGINT) AS late_orders,
       CAST(count(*) AS BIGINT) AS eligible_orders,
       CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS DOUBLE) / count(*) AS late_rate
FROM orders
WHERE delivery_status IN ('Advance shipping', 'Shipping on time', 'Late delivery')
GROUP BY order_year, shipping_mode
