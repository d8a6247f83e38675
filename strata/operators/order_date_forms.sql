-- Order dates of all three sources, converted by column type.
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
)
SELECT 'coffee_orders' AS source, order_id, calendar_date AS order_date FROM serial_rows
UNION ALL SELECT 'coffee_orders_text', order_id, calendar_date FROM text_dated
UNION ALL SELECT 'coffee_order_feed', order_id, CAST(timezone('UTC', order_date) AS DATE) FROM coffee_order_feed
