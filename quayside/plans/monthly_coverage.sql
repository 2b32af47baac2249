-- Per order month: orders by population, other-status share, first/last order and last shipment.
WITH orders AS (
    SELECT order_id,
           min(regexp_replace(market, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS market,
           min(regexp_replace(delivery_status, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS delivery_status,
           min(regexp_replace(order_status, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS order_status,
           min(regexp_replace(shipping_mode, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS shipping_mode,
           min(days_for_shipping_real - days_for_shipment_scheduled) AS gap,
           min(try_strptime(regexp_replace(order_date, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%m/%d/%Y %H:%M')) AS order_date,
           min(try_strptime(regexp_replace(shipping_date, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%m/%d/%Y %H:%M')) AS shipping_date
    FROM shipment_lines GROUP BY order_id
),
flagged AS (
    SELECT *,
           CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           coalesce(delivery_status IN ('Advance shipping', 'Shipping on time', 'Late delivery'), false) AS eligible,
           coalesce(delivery_status = 'Late delivery', false) AS is_late
    FROM orders
)
SELECT order_month,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE eligible) AS BIGINT) AS eligible_orders,
       CAST(count(*) FILTER (WHERE eligible AND is_late) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE delivery_status = 'Shipping canceled') AS BIGINT) AS canceled_orders,
       CAST(count(*) FILTER (WHERE order_status IN ('COMPLETE', 'CLOSED')) AS BIGINT) AS complete_closed_orders,
       min(order_date) AS first_order,
       max(order_date) AS last_order,
       max(shipping_date) AS last_shipment,
       CAST(count(*) - count(*) FILTER (WHERE order_status IN ('COMPLETE', 'CLOSED')) AS BIGINT) AS other_order_status_orders,
       CAST(count(*) - count(*) FILTER (WHERE order_status IN ('COMPLETE', 'CLOSED')) AS DOUBLE) / count(*) AS other_status_share
FROM flagged GROUP BY order_month
