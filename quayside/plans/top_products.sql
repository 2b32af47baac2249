-- The ten products with the largest net sales (ties by name), with profit and margin.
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
),
g AS (SELECT product, sum(net) AS net_sales, sum(profit) AS total_profit, sum(quantity) AS units FROM m GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC NULLS LAST, product) AS INTEGER) AS rank,
       product, net_sales, total_profit, total_profit / nullif(net_sales, 0) AS profit_margin, CAST(units AS BIGINT) AS units
FROM g ORDER BY net_sales DESC NULLS LAST, product LIMIT 10
