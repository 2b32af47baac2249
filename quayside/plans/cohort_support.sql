-- Primary buyers per channel and listed signup cohort, and whether each channel reaches 50 in every listed cohort.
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
),
primary_buyers AS (SELECT * FROM features WHERE primary_eligible),
bounds AS (
    SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS rb,
           quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS fb,
           quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mb
    FROM primary_buyers
),
scored AS (
    SELECT p.customer_id,
           CAST(6 - (1 + (rb[1] < recency)::INT + (rb[2] < recency)::INT + (rb[3] < recency)::INT + (rb[4] < recency)::INT) AS INTEGER) AS R,
           CAST(1 + (fb[1] < frequency)::INT + (fb[2] < frequency)::INT + (fb[3] < frequency)::INT + (fb[4] < frequency)::INT AS INTEGER) AS F,
           CAST(1 + (mb[1] < monetary)::INT + (mb[2] < monetary)::INT + (mb[3] < monetary)::INT + (mb[4] < monetary)::INT AS INTEGER) AS M
    FROM primary_buyers p, bounds
),
segmented AS (
    SELECT *,
           CASE WHEN R >= 4 AND F >= 4 AND M >= 4 THEN 'Champions'
                WHEN R >= 3 AND F >= 4 THEN 'Loyal'
                WHEN R <= 2 AND F >= 3 THEN 'At risk'
                WHEN R <= 2 AND F <= 2 THEN 'Lapsed low-frequency'
                WHEN R >= 4 AND F <= 2 THEN 'Recent low-frequency'
                ELSE 'Developing' END AS segment
    FROM scored
),
customer_rfm AS (
    SELECT f.*, s.R, s.F, s.M, coalesce(s.segment, f.eligibility) AS segment
    FROM features f LEFT JOIN segmented s ON f.customer_id = s.customer_id
),
prim AS (SELECT * FROM customer_rfm WHERE primary_eligible AND acquisition_channel IS NOT NULL),
listed AS (
    SELECT * FROM (VALUES ('annual', '2024'), ('annual', '2025'), ('half_year', '2024 H1'), ('half_year', '2024 H2'),
                          ('half_year', '2025 H1'), ('half_year', '2025 H2')) AS l(period_type, cohort)
),
rows_ AS (
    SELECT 'annual' AS period_type, acquisition_channel, signup_cohort AS cohort FROM prim
    UNION ALL
    SELECT 'half_year', acquisition_channel, signup_half FROM prim
),
channels AS (SELECT DISTINCT period_type, acquisition_channel FROM rows_),
counts AS (SELECT period_type, acquisition_channel, cohort, count(*) AS buyers FROM rows_ GROUP BY ALL),
dense AS (
    SELECT c.period_type, c.acquisition_channel, l.cohort, coalesce(n.buyers, 0) AS buyers
    FROM channels c JOIN listed l ON c.period_type = l.period_type
    LEFT JOIN counts n ON n.period_type = c.period_type AND n.acquisition_channel = c.acquisition_channel AND n.cohort = l.cohort
)
SELECT period_type, acquisition_channel, cohort, CAST(buyers AS BIGINT) AS buyers,
       min(buyers) OVER (PARTITION BY period_type, acquisition_channel) >= 50 AS supported
FROM dense
