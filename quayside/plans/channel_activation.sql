-- Per acquisition channel: accounts, ordering, buying and fully priced accounts, value, activation and price coverage.
WITH orders AS (SELECT DISTINCT * FROM web_orders),
medians AS (
    SELECT product_id, round(median(CAST(unit_price AS DOUBLE)), 3) AS med
    FROM web_order_lines GROUP BY product_id
),
lines AS (
    SELECT l.order_id,
           sum(l.quantity * CAST(l.unit_price AS DOUBLE) - CAST(l.discount_amount AS DOUBLE)) AS observed,
           sum(l.quantity * coalesce(CAST(l.unit_price AS DOUBLE), m.med) - CAST(l.discount_amount AS DOUBLE)) AS estimated,
           count(*) FILTER (WHERE l.unit_price IS NULL) AS missing,
           count(*) AS n
    FROM web_order_lines l LEFT JOIN medians m ON l.product_id = m.product_id
    GROUP BY l.order_id
),
audited AS (
    SELECT o.*, l.observed, l.estimated,
           coalesce(l.missing = 0 AND l.n IS NOT NULL, false) AS complete_price,
           coalesce(o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2026-01-01', false)
               AND coalesce(o.status = 'completed', false) AS qualifying
    FROM orders o LEFT JOIN lines l ON o.order_id = l.order_id
),
q AS (SELECT * FROM audited WHERE qualifying),
gaps AS (
    SELECT customer_id,
           date_diff('microsecond', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id), order_date) / 86400000000.0 AS gap
    FROM q
),
f AS (
    SELECT customer_id, max(order_date) AS latest, count(DISTINCT order_id) AS frequency,
           coalesce(sum(observed), 0) AS spend, coalesce(sum(estimated), 0) AS est, bool_and(complete_price) AS complete,
           coalesce(sum(observed) FILTER (WHERE order_date >= TIMESTAMP '2025-01-01'), 0) AS v25
    FROM q GROUP BY customer_id
),
g AS (SELECT customer_id, median(gap) AS med FROM gaps GROUP BY customer_id),
any_order AS (SELECT DISTINCT customer_id FROM orders),
features AS (
    SELECT a.customer_id, a.signup_date, a.acquisition_channel,
           f.latest AS latest_purchase,
           CAST(f.frequency AS BIGINT) AS frequency,
           CAST(f.spend AS DOUBLE) AS observed_partial_spend,
           CAST(f.est AS DOUBLE) AS estimated_spend,
           f.complete AS complete_price,
           CAST(date_diff('day', CAST(f.latest AS DATE), DATE '2026-01-01') AS INTEGER) AS recency,
           CAST(g.med AS DOUBLE) AS median_purchase_gap_days,
           CAST(f.v25 AS DOUBLE) AS value_2025,
           ao.customer_id IS NOT NULL AS has_any_order,
           f.customer_id IS NOT NULL AS has_qualifying_purchase,
           f.customer_id IS NOT NULL AND coalesce(f.complete, false) AS primary_eligible,
           CASE WHEN f.customer_id IS NOT NULL AND coalesce(f.complete, false) THEN 'Primary fully priced'
                WHEN f.customer_id IS NOT NULL THEN 'Incomplete historical prices'
                WHEN ao.customer_id IS NULL THEN 'No observed order'
                ELSE 'Only non-completed / outside window' END AS eligibility,
           CASE WHEN f.customer_id IS NOT NULL AND coalesce(f.complete, false) THEN CAST(f.spend AS DOUBLE) END AS monetary,
           CAST(year(a.signup_date) AS VARCHAR) AS signup_cohort,
           CAST(year(a.signup_date) AS VARCHAR) || CASE WHEN month(a.signup_date) <= 6 THEN ' H1' ELSE ' H2' END AS signup_half
    FROM web_accounts a
    LEFT JOIN f ON a.customer_id = f.customer_id
    LEFT JOIN g ON a.customer_id = g.customer_id
    LEFT JOIN any_order ao ON a.customer_id = ao.customer_id
)
SELECT acquisition_channel,
       CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE has_any_order) AS BIGINT) AS any_order,
       CAST(count(*) FILTER (WHERE has_qualifying_purchase) AS BIGINT) AS completed_buyers,
       CAST(count(*) FILTER (WHERE primary_eligible) AS BIGINT) AS scored_buyers,
       coalesce(sum(observed_partial_spend), 0.0) AS observed_partial_value,
       CAST(count(*) FILTER (WHERE has_qualifying_purchase) AS DOUBLE) / count(*) AS activation_rate,
       CAST(count(*) FILTER (WHERE primary_eligible) AS DOUBLE) / nullif(count(*) FILTER (WHERE has_qualifying_purchase), 0) AS price_coverage,
       count(*) FILTER (WHERE primary_eligible) < 50 AS small_group
FROM features WHERE acquisition_channel IS NOT NULL
GROUP BY acquisition_channel
