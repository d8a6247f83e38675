-- Curated sales with country and quantity, without roast and size.
-- include curated_lines.part.sql
SELECT order_id, order_date, customer_id, country, coffee_type, quantity, unit_price, sales
FROM coffee_sales
