-- Workbook order lines occurring more than once, with copies.
SELECT order_id, order_date, customer_id, product_id, quantity, customer_name, email, country, coffee_type, roast_type, size, unit_price, sales, COUNT(*) AS copies
FROM coffee_orders
GROUP BY order_id, order_date, customer_id, product_id, quantity, customer_name, email, country, coffee_type, roast_type, size, unit_price, sales
HAVING COUNT(*) > 1
