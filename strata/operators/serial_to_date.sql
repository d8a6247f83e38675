-- Spreadsheet serial order dates with their calendar dates.
WITH serial_rows AS (
    SELECT *,
           CASE WHEN NOT isnan(order_date) AND order_date >= -81182 AND order_date < 132321
                THEN DATE '1899-12-30' + CAST(floor(order_date) AS INTEGER) END AS calendar_date
    FROM coffee_orders
)
SELECT order_id, order_date AS serial, calendar_date AS order_date FROM serial_rows
