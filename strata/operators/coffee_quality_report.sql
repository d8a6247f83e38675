-- What the coffee load drops, decodes as unknown, imputes or repeats.
WITH serial_rows AS (
    SELECT *,
           CASE WHEN NOT isnan(order_date) AND order_date >= -81182 AND order_date < 132321
                THEN DATE '1899-12-30' + CAST(floor(order_date) AS INTEGER) END AS calendar_date
    FROM coffee_orders
),
text_rows AS (
    SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS trimmed_date
    FROM coffee_orders_text
),
text_dated AS (
    SELECT *,
           COALESCE(
               CASE WHEN regexp_full_match(trimmed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(trimmed_date, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(trimmed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN CAST(try_strptime(trimmed_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
               CASE WHEN regexp_full_match(trimmed_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(trimmed_date, '%m/%d/%Y') AS DATE) END
           ) AS calendar_date
    FROM text_rows
),
dated_lines AS (
    SELECT 'coffee_orders' AS source, order_id, customer_id, product_id, quantity,
           CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
           calendar_date AS order_date
    FROM serial_rows
    UNION ALL
    SELECT 'coffee_orders_text', order_id, customer_id, product_id, quantity,
           CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END,
           calendar_date
    FROM text_dated
),
kept AS (
    SELECT *, COALESCE(unit_price, CAST(CASE substring(product_id, 1, 1) WHEN 'R' THEN 5.0 WHEN 'E' THEN 3.0 WHEN 'L' THEN 6.0
                     WHEN 'A' THEN 4.5 WHEN 'M' THEN 6.5 ELSE 5.0 END AS DOUBLE)) * quantity AS line_sales
    FROM dated_lines WHERE order_date IS NOT NULL AND order_id IS NOT NULL
),
repeats AS (
    SELECT COUNT(*) - 1 AS extra FROM coffee_orders GROUP BY order_id, order_date, customer_id, product_id, quantity, customer_name, email, country, coffee_type, roast_type, size, unit_price, sales
    UNION ALL
    SELECT COUNT(*) - 1 FROM coffee_orders_text GROUP BY order_id, order_date, customer_id, product_id, quantity, customer_name, email, country, coffee_type, roast_type, size, unit_price, sales
)
SELECT 'rows_read' AS "check", CAST(COUNT(*) AS BIGINT) AS rows FROM dated_lines
UNION ALL SELECT 'invalid_date', COUNT(*) FROM dated_lines WHERE order_date IS NULL
UNION ALL SELECT 'null_order_id', COUNT(*) FROM dated_lines WHERE order_date IS NOT NULL AND order_id IS NULL
UNION ALL SELECT 'rows_curated', COUNT(*) FROM kept
UNION ALL SELECT 'unknown_coffee_type', COUNT(*) FROM kept WHERE CASE substring(product_id, 1, 1) WHEN 'R' THEN 'Regular' WHEN 'E' THEN 'Espresso'
                WHEN 'L' THEN 'Latte' WHEN 'A' THEN 'Americano' WHEN 'M' THEN 'Mocha' ELSE 'Unknown' END = 'Unknown'
UNION ALL SELECT 'unknown_roast_type', COUNT(*) FROM kept WHERE CASE substring(product_id, 2, 1) WHEN 'S' THEN 'Light' WHEN 'M' THEN 'Medium' WHEN 'D' THEN 'Dark' ELSE 'Unknown' END = 'Unknown'
UNION ALL SELECT 'null_size', COUNT(*) FROM kept WHERE (CASE WHEN regexp_full_match(substring(product_id, 3), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(substring(product_id, 3)) AS DOUBLE) END) IS NULL
UNION ALL SELECT 'imputed_price', COUNT(*) FROM kept WHERE unit_price IS NULL
UNION ALL SELECT 'null_sales', COUNT(*) FROM kept WHERE line_sales IS NULL
UNION ALL SELECT 'repeated_rows', CAST(SUM(extra) AS BIGINT) FROM repeats
