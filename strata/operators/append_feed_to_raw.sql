-- Point-of-sale events in the raw coffee columns.
SELECT order_id, CAST(timezone('UTC', order_date) AS DATE) AS order_date, customer_id, product_id,
       quantity, CAST(NULL AS VARCHAR) AS customer_name, CAST(NULL AS VARCHAR) AS email,
       CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS coffee_type,
       CAST(NULL AS VARCHAR) AS roast_type, CAST(NULL AS VARCHAR) AS size,
       CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
       CAST(NULL AS DOUBLE) AS sales
FROM coffee_order_feed
