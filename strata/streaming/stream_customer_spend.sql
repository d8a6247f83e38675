-- Events, spend and latest order time per customer.
WITH first_arrivals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_number
        FROM coffee_order_feed) t
    WHERE copy_number = 1
),
priced AS (
    SELECT customer_id, order_date AS order_at, CAST(timezone('UTC', order_date) AS DATE) AS order_day,
           CASE substring(product_id, 1, 1) WHEN 'R' THEN 'Regular' WHEN 'E' THEN 'Espresso'
                WHEN 'L' THEN 'Latte' WHEN 'A' THEN 'Americano' WHEN 'M' THEN 'Mocha' ELSE 'Unknown' END AS coffee_type,
           COALESCE(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END, CAST(CASE substring(product_id, 1, 1) WHEN 'R' THEN 5.0 WHEN 'E' THEN 3.0 WHEN 'L' THEN 6.0
                     WHEN 'A' THEN 4.5 WHEN 'M' THEN 6.5 ELSE 5.0 END AS DOUBLE)) AS price,
           COALESCE(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END, CAST(CASE substring(product_id, 1, 1) WHEN 'R' THEN 5.0 WHEN 'E' THEN 3.0 WHEN 'L' THEN 6.0
                     WHEN 'A' THEN 4.5 WHEN 'M' THEN 6.5 ELSE 5.0 END AS DOUBLE)) * quantity AS sales
    FROM first_arrivals
)
SELECT customer_id, COUNT(*) AS events, SUM(sales) AS total_sales, MAX(order_at) AS last_order_at
FROM priced
GROUP BY customer_id
