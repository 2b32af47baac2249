-- Every copy of order rows that occur more than once (nulls compare equal).
WITH counted AS (
    SELECT order_id, customer_id, order_date, status, count(*) AS copies
    FROM web_orders GROUP BY ALL
)
SELECT order_id, customer_id, order_date, status
FROM counted, range(copies) AS r(i)
WHERE copies > 1
