-- The name, email and country most lines of a customer state.
-- include curated_lines.part.sql
, stated AS (
    SELECT nullif(regexp_replace(customer_id, space, '', 'g'), '') AS customer_id, field,
           nullif(regexp_replace(value, space, '', 'g'), '') AS value
    FROM (SELECT customer_id, 'customer_name' AS field, customer_name AS value FROM raw_coffee
          UNION ALL SELECT customer_id, 'email', lower(email) FROM raw_coffee
          UNION ALL SELECT customer_id, 'country', country FROM raw_coffee),
         (SELECT '^[\s\v\x{85}\x{2028}\x{2029}\pZ]+|[\s\v\x{85}\x{2028}\x{2029}\pZ]+$' AS space)
),
chosen AS (
    SELECT customer_id, field, value
    FROM (SELECT customer_id, field, value, COUNT(*) AS lines FROM stated
          WHERE customer_id IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY customer_id, field
                               ORDER BY value IS NULL, lines DESC, value) = 1
)
SELECT customer_id, MAX(value) FILTER (field = 'customer_name') AS customer_name,
       MAX(value) FILTER (field = 'email') AS email, MAX(value) FILTER (field = 'country') AS country
FROM chosen
GROUP BY customer_id
