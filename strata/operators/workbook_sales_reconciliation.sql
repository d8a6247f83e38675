-- Monthly totals as typed and as computed.
-- include curated_lines.part.sql
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS lines,
       SUM(workbook_sales) AS workbook_sales, SUM(sales) AS total_sales,
       COUNT(*) FILTER (abs(workbook_sales - sales) > 0.005
                        OR (workbook_sales IS NULL) <> (sales IS NULL)) AS differing_lines
FROM coffee_sales
GROUP BY 1
