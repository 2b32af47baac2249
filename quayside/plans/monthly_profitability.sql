-- Retail figures per month with gross sales, discount and the effective discount rate.
WITH t AS (SELECT DISTINCT * FROM store_transactions),
p AS (
    SELECT transaction_id, order_date, quantity, unit_cost, coalesce(discount_rate, 0.0) AS rate,
           regexp_replace(regexp_replace(product, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS product,
           CASE WHEN regexp_matches(price, '^[0-9]+(\.[0-9]+)?$') THEN CAST(price AS DOUBLE) END AS unit_price
    FROM (SELECT *, replace(regexp_replace(regexp_replace(unit_price, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '^\$', ''), ',', '') AS price FROM t)
),
m AS (
    SELECT *, quantity * unit_price AS gross, quantity * unit_price * rate AS discount,
           quantity * unit_price - quantity * unit_price * rate AS net,
           quantity * unit_price - quantity * unit_price * rate - quantity * unit_cost AS profit
    FROM p
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       sum(net) AS net_sales, sum(profit) AS total_profit, sum(profit) / nullif(sum(net), 0) AS profit_margin,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(net) / count(DISTINCT transaction_id) AS aov,
       sum(gross) AS gross_sales, sum(discount) AS discount_amount, sum(discount) / nullif(sum(gross), 0) AS effective_discount_rate
FROM m GROUP BY 1
