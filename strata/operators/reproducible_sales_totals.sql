-- Lines, total sales and mean price per coffee type.
-- include curated_lines.part.sql
SELECT coffee_type, COUNT(*) AS lines, SUM(sales) AS total_sales, AVG(unit_price) AS avg_price
FROM coffee_sales
GROUP BY coffee_type
