-- Item rows and items with negative recorded profit per delivery status.
SELECT regexp_replace(delivery_status, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS delivery_status,
       CAST(count(*) AS BIGINT) AS item_rows,
       CAST(count(*) FILTER (WHERE order_profit_per_order < 0) AS BIGINT) AS negative_profit_items,
       CAST(count(*) FILTER (WHERE order_profit_per_order < 0) AS DOUBLE) / count(*) AS negative_profit_share
FROM shipment_lines
GROUP BY 1
