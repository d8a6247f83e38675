-- Snake names of the delivered tables' column headers.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS header,
       trim(lower(regexp_replace(column_name, '[^a-zA-Z0-9]+', '_', 'g')), '_') AS column_name
FROM information_schema.columns
WHERE table_name IN ('bank_churners', 'coffee_orders', 'coffee_orders_text', 'coffee_order_feed')
