-- Rate summaries for seven groupings of eligible orders in one long table.
WITH orders AS (
    SELECT order_id,
           min(regexp_replace(order_region, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS region,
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
g AS (
    SELECT CASE
               WHEN GROUPING(market, region, shipping_mode, order_year) = 7 THEN 'market'
               WHEN GROUPING(market, region, shipping_mode, order_year) = 11 THEN 'region'
               WHEN GROUPING(market, region, shipping_mode, order_year) = 13 THEN 'shipping_mode'
               WHEN GROUPING(market, region, shipping_mode, order_year) = 5 THEN 'market_mode'
               WHEN GROUPING(market, region, shipping_mode, order_year) = 6 THEN 'market_year'
               WHEN GROUPING(market, region, shipping_mode, order_year) = 9 THEN 'region_mode'
               WHEN GROUPING(market, region, shipping_mode, order_year) = 10 THEN 'region_year'
           END AS grouping,
           market, region, shipping_mode, order_year,
           CAST(count(*) AS DOUBLE) AS n,
           CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) AS k
    FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM flagged WHERE eligible)
    GROUP BY GROUPING SETS ((market), (region), (shipping_mode), (market, shipping_mode), (market, order_year),
                            (region, shipping_mode), (region, order_year))
),
t AS (SELECT *, sum(n) OVER (PARTITION BY grouping) AS tn, sum(k) OVER (PARTITION BY grouping) AS tk FROM g),
z AS (SELECT 1.959963984540054 AS z)
SELECT grouping, market, region, shipping_mode, order_year,
       CAST(n AS BIGINT) AS eligible_orders,
       CAST(k AS BIGINT) AS late_orders,
       k / n AS late_rate,
       greatest(0.0, (k / n + z * z / (2 * n)) / (1 + z * z / n) - z * sqrt(((k / n) * (1 - k / n) / n + z * z / (4 * n * n)) / (1 + z * z / n))) AS late_rate_ci_low,
       least(1.0, (k / n + z * z / (2 * n)) / (1 + z * z / n) + z * sqrt(((k / n) * (1 - k / n) / n + z * z / (4 * n * n)) / (1 + z * z / n))) AS late_rate_ci_high,
       CASE WHEN tk = 0 THEN NULL ELSE k / tk END AS late_order_share,
       (k / n - tk / tn) * 100 AS pp_vs_filtered_overall,
       n < 100 AS low_volume
FROM t, z
