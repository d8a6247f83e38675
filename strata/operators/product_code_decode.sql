-- Every distinct product code with its decoding and line count.
WITH codes AS (
    SELECT product_id FROM coffee_orders
    UNION ALL SELECT product_id FROM coffee_orders_text
    UNION ALL SELECT product_id FROM coffee_order_feed
)
SELECT product_id, CASE substring(product_id, 1, 1) WHEN 'R' THEN 'Regular' WHEN 'E' THEN 'Espresso'
                WHEN 'L' THEN 'Latte' WHEN 'A' THEN 'Americano' WHEN 'M' THEN 'Mocha' ELSE 'Unknown' END AS coffee_type, CASE substring(product_id, 2, 1) WHEN 'S' THEN 'Light' WHEN 'M' THEN 'Medium' WHEN 'D' THEN 'Dark' ELSE 'Unknown' END AS roast_type, CASE WHEN regexp_full_match(substring(product_id, 3), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(substring(product_id, 3)) AS DOUBLE) END AS size,
       CAST(CASE substring(product_id, 1, 1) WHEN 'R' THEN 5.0 WHEN 'E' THEN 3.0 WHEN 'L' THEN 6.0
                     WHEN 'A' THEN 4.5 WHEN 'M' THEN 6.5 ELSE 5.0 END AS DOUBLE) AS default_price, COUNT(*) AS lines
FROM codes
GROUP BY product_id
