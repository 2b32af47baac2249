-- Headline retail figures over de-duplicated transactions with parsed prices.
WITH t AS (SELECT DISTINCT * FROM store_transactions),
p AS (
    SELECT transaction_id, quantity, unit_cost, coalesce(discount_rate, 0.0) AS rate,
           CASE WHEN regexp_matches(price, '^[0-9]+(\.[0-9]+)?$') THEN CAST(price AS DOUBLE) END AS unit_price
    FROM (SELECT *, replace(regexp_replace(regexp_replace(unit_price, '\s+', '', 'g'), '^\$', ''), ',', '') AS price FROM t)
),
m AS (
    SELECT transaction_id, quantity,
           quantity * unit_price - quantity * unit_price * rate AS net,
           quantity * unit_price - quantity * unit_price * rate - quantity * unit_cost AS profit
    FROM p
)
SELECT sum(net) AS net_sales,
       sum(profit) AS total_profit,
       sum(profit) / nullif(sum(net), 0) AS profit_margin,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       sum(net) / nullif(count(DISTINCT transaction_id), 0) AS aov
FROM m
