-- First arrival of every point-of-sale event.
WITH first_arrivals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_number
        FROM coffee_order_feed) t
    WHERE copy_number = 1
)
SELECT event_id, order_id, order_date, customer_id, product_id, quantity, unit_price, received_at
FROM first_arrivals
