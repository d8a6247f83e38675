-- Orders whose lines name more than one customer.
WITH lines AS (
    SELECT order_id, customer_id FROM coffee_orders
    UNION ALL
    SELECT order_id, customer_id FROM coffee_orders_text
)
SELECT order_id, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines
FROM lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING COUNT(DISTINCT customer_id) >= 2
