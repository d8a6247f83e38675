-- How late first arrivals come, per UTC order day.
WITH first_arrivals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_number
        FROM coffee_order_feed) t
    WHERE copy_number = 1
)
SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_day, COUNT(*) AS events,
       MAX((epoch_us(received_at) - epoch_us(order_date)) / 1e6) AS max_delay_seconds,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE)
                              > CAST(timezone('UTC', order_date) AS DATE)) AS next_day_events
FROM first_arrivals
GROUP BY 1
