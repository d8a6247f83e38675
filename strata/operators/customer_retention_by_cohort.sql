-- Customers of a first month who bought again later.
-- include curated_lines.part.sql
, bought AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM coffee_sales WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       COUNT(*) AS customers, ANY_VALUE(cohort_size) AS cohort_size, COUNT(*) / ANY_VALUE(cohort_size) AS retention_rate
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
