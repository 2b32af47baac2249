-- Overall late rate for all eligible orders, outside the final month, and COMPLETE/CLOSED orders.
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
),
final AS (SELECT max(order_month) AS m FROM flagged),
pops AS (
    SELECT 'primary' AS population, count(*) FILTER (WHERE eligible) AS e, count(*) FILTER (WHERE eligible AND is_late) AS l FROM flagged
    UNION ALL
    SELECT 'exclude_final_month', count(*) FILTER (WHERE eligible AND order_month IS DISTINCT FROM (SELECT m FROM final) AND order_month IS NOT NULL),
           count(*) FILTER (WHERE eligible AND is_late AND order_month IS DISTINCT FROM (SELECT m FROM final) AND order_month IS NOT NULL) FROM flagged
    UNION ALL
    SELECT 'complete_closed', count(*) FILTER (WHERE eligible AND order_status IN ('COMPLETE', 'CLOSED')),
           count(*) FILTER (WHERE eligible AND is_late AND order_status IN ('COMPLETE', 'CLOSED')) FROM flagged
)
SELECT population, CAST(e AS BIGINT) AS eligible_orders, CAST(l AS BIGINT) AS late_orders,
       CASE WHEN e = 0 THEN NULL ELSE CAST(l AS DOUBLE) / e END AS late_rate
FROM pops
