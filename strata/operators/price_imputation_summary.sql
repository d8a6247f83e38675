-- Imputed and non-positive prices per coffee type over the kept lines.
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
raw_coffee AS (
    SELECT order_id, calendar_date AS order_date, customer_id, product_id, quantity,
           customer_name, email, country, coffee_type, roast_type, size,
           CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
           CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales
    FROM serial_rows WHERE calendar_date IS NOT NULL
    UNION ALL
    SELECT order_id, calendar_date AS order_date, customer_id, product_id, quantity,
           customer_name, email, country, coffee_type, roast_type, size,
           CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
           CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales
    FROM text_dated WHERE calendar_date IS NOT NULL
),
kept AS (SELECT *, CASE substring(product_id, 1, 1) WHEN 'R' THEN 'Regular' WHEN 'E' THEN 'Espresso'
                WHEN 'L' THEN 'Latte' WHEN 'A' THEN 'Americano' WHEN 'M' THEN 'Mocha' ELSE 'Unknown' END AS decoded_type FROM raw_coffee WHERE order_id IS NOT NULL)
SELECT decoded_type AS coffee_type, COUNT(*) AS lines,
       CAST(SUM(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS imputed_lines,
       SUM(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) / COUNT(*) AS imputed_share,
       CAST(SUM(CASE WHEN unit_price <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS nonpositive_price_lines
FROM kept
GROUP BY decoded_type
