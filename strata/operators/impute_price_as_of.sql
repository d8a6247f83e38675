-- Sales lines whose missing prices come from the product's last earlier day with a price.
-- include curated_lines.part.sql
, lines AS (
    SELECT order_id, order_date, customer_id, product_id, quantity, unit_price AS delivered,
           CAST(CASE substring(product_id, 1, 1) WHEN 'R' THEN 5.0 WHEN 'E' THEN 3.0 WHEN 'L' THEN 6.0
                     WHEN 'A' THEN 4.5 WHEN 'M' THEN 6.5 ELSE 5.0 END AS DOUBLE) AS default_price
    FROM raw_coffee WHERE order_id IS NOT NULL
),
days AS (
    SELECT product_id AS product, order_date AS day, MAX(delivered) AS earlier
    FROM lines WHERE delivered > 0 GROUP BY ALL
)
SELECT order_id, order_date, customer_id, product_id,
       COALESCE(delivered, earlier, default_price) AS unit_price,
       COALESCE(delivered, earlier, default_price) * quantity AS sales,
       CASE WHEN delivered IS NOT NULL THEN 'delivered' WHEN earlier IS NOT NULL THEN 'earlier'
            ELSE 'default' END AS price_source
FROM lines ASOF LEFT JOIN days ON product_id = product AND order_date > day
