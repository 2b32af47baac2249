-- One-row headline of the whole shipping extract.
WITH orders AS (
    SELECT order_id,
           min(regexp_replace(delivery_status, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS delivery_status,
           min(regexp_replace(order_status, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS order_status,
           min(strptime(regexp_replace(order_date, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%m/%d/%Y %H:%M')) AS order_date
    FROM shipment_lines GROUP BY order_id
),
flags AS (
    SELECT *,
           delivery_status IN ('Advance shipping', 'Shipping on time', 'Late delivery') AS eligible,
           delivery_status = 'Late delivery' AS is_late,
           order_status IN ('COMPLETE', 'CLOSED') AS complete_closed
    FROM orders
),
c AS (
    SELECT CAST(count(*) AS DOUBLE) AS total,
           CAST(count(*) FILTER (WHERE eligible) AS DOUBLE) AS n,
           CAST(count(*) FILTER (WHERE eligible AND is_late) AS DOUBLE) AS k,
           count(*) FILTER (WHERE delivery_status = 'Shipping canceled') AS canceled,
           count(*) FILTER (WHERE complete_closed) AS cc,
           count(*) FILTER (WHERE eligible AND complete_closed) AS se,
           count(*) FILTER (WHERE eligible AND complete_closed AND is_late) AS sl,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM flags
),
z AS (SELECT 1.959963984540054 AS z)
SELECT CAST(total AS BIGINT) AS total_orders,
       CAST(n AS BIGINT) AS eligible_orders,
       CAST(k AS BIGINT) AS late_orders,
       CAST(canceled AS BIGINT) AS canceled_orders,
       CAST(cc AS BIGINT) AS complete_closed_orders,
       k / n AS late_rate,
       greatest(0.0, (k / n + z * z / (2 * n)) / (1 + z * z / n) - z * sqrt(((k / n) * (1 - k / n) / n + z * z / (4 * n * n)) / (1 + z * z / n))) AS late_rate_ci_low,
       least(1.0, (k / n + z * z / (2 * n)) / (1 + z * z / n) + z * sqrt(((k / n) * (1 - k / n) / n + z * z / (4 * n * n)) / (1 + z * z / n))) AS late_rate_ci_high,
       CAST(se AS BIGINT) AS sensitivity_eligible_orders,
       CAST(sl AS BIGINT) AS sensitivity_late_orders,
       CASE WHEN se = 0 THEN NULL ELSE CAST(sl AS DOUBLE) / se END AS sensitivity_late_rate,
       first_order_date, last_order_date
FROM c, z
