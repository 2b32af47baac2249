-- Per shipping mode: day-gap distribution over eligible orders beside the rate summary.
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
    SELECT shipping_mode,
           CAST(count(*) AS DOUBLE) AS n,
           CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) AS k,
           quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_gap_days,
           quantile_cont(CAST(gap AS DOUBLE), 0.25) AS gap_p25_days,
           quantile_cont(CAST(gap AS DOUBLE), 0.75) AS gap_p75_days,
           avg(gap) AS mean_gap_days,
           quantile_cont(CAST(gap AS DOUBLE), 0.5) FILTER (WHERE is_late) AS late_median_gap_days,
           count(*) FILTER (WHERE is_late AND gap > 0) AS lpg
    FROM flagged WHERE eligible GROUP BY shipping_mode
),
t AS (SELECT *, sum(n) OVER () AS tn, sum(k) OVER () AS tk FROM g),
z AS (SELECT 1.959963984540054 AS z)
SELECT shipping_mode,
       CAST(n AS BIGINT) AS eligible_orders,
       CAST(k AS BIGINT) AS late_orders,
       k / n AS late_rate,
       greatest(0.0, (k / n + z * z / (2 * n)) / (1 + z * z / n) - z * sqrt(((k / n) * (1 - k / n) / n + z * z / (4 * n * n)) / (1 + z * z / n))) AS late_rate_ci_low,
       least(1.0, (k / n + z * z / (2 * n)) / (1 + z * z / n) + z * sqrt(((k / n) * (1 - k / n) / n + z * z / (4 * n * n)) / (1 + z * z / n))) AS late_rate_ci_high,
       CASE WHEN tk = 0 THEN NULL ELSE k / tk END AS late_order_share,
       (k / n - tk / tn) * 100 AS pp_vs_filtered_overall,
       n < 100 AS low_volume,
       median_gap_days, gap_p25_days, gap_p75_days,
       CAST(mean_gap_days AS DOUBLE) AS mean_gap_days,
       late_median_gap_days,
       CAST(lpg AS BIGINT) AS late_orders_positive_gap,
       CASE WHEN k = 0 THEN NULL ELSE lpg / k END AS late_positive_gap_share
FROM t, z
