-- Late-delivery rate per market over eligible orders (one row per order after trimming).
WITH items AS (
    SELECT order_id,
           regexp_replace(market, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS market,
           regexp_replace(delivery_status, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS delivery_status
    FROM shipment_lines
),
orders AS (
    SELECT order_id, min(market) AS market, min(delivery_status) AS delivery_status
    FROM items GROUP BY order_id
),
grp AS (
    SELECT market,
           CAST(count(*) AS DOUBLE) AS n,
           CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS DOUBLE) AS k
    FROM orders
    WHERE delivery_status IN ('Advance shipping', 'Shipping on time', 'Late delivery')
    GROUP BY market
),
tot AS (SELECT sum(n) AS tn, sum(k) AS tk FROM grp),
z AS (SELECT 1.959963984540054 AS z),
calc AS (
    SELECT market, n, k, k / n AS p, 1 + z * z / n AS d, z, tn, tk FROM grp, tot, z
)
SELECT market,
       CAST(n AS BIGINT) AS eligible_orders,
       CAST(k AS BIGINT) AS late_orders,
       p AS late_rate,
       greatest(0.0, (p + z * z / (2 * n)) / d - z * sqrt((p * (1 - p) / n + z * z / (4 * n * n)) / d)) AS late_rate_ci_low,
       least(1.0, (p + z * z / (2 * n)) / d + z * sqrt((p * (1 - p) / n + z * z / (4 * n * n)) / d)) AS late_rate_ci_high,
       CASE WHEN tk = 0 THEN NULL ELSE k / tk END AS late_order_share,
       (p - tk / tn) * 100 AS pp_vs_filtered_overall,
       n < 100 AS low_volume
FROM calc
