-- Visits: a customer's events with less than 30 minutes from each to the next.
WITH first_arrivals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_number
        FROM coffee_order_feed) t
    WHERE copy_number = 1 AND customer_id IS NOT NULL
),
priced AS (
    SELECT customer_id, order_date, event_id,
           COALESCE(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END, CAST(CASE substring(product_id, 1, 1) WHEN 'R' THEN 5.0 WHEN 'E' THEN 3.0 WHEN 'L' THEN 6.0
                     WHEN 'A' THEN 4.5 WHEN 'M' THEN 6.5 ELSE 5.0 END AS DOUBLE)) * quantity AS sales,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, event_id) AS pause
    FROM first_arrivals
),
numbered AS (
    SELECT *, COUNT(*) FILTER (pause >= INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY order_date, event_id ROWS UNBOUNDED PRECEDING) AS visit
    FROM priced
)
SELECT customer_id, MIN(order_date) AS visit_start, MAX(order_date) AS visit_end,
       COUNT(*) AS events, SUM(sales) AS total_sales
FROM numbered GROUP BY customer_id, visit
