-- Day-first or month-first date texts per separator.
WITH parts AS (
    SELECT regexp_extract(trimmed, form, 1) AS first, regexp_extract(trimmed, form, 2) AS separator,
           regexp_extract(trimmed, form, 3) AS second, regexp_extract(trimmed, form, 5) AS year
    FROM (SELECT regexp_replace(order_date, space, '', 'g') AS trimmed, form
          FROM coffee_orders_text,
               (SELECT '^[\s\v\x{85}\x{2028}\x{2029}\pZ]+|[\s\v\x{85}\x{2028}\x{2029}\pZ]+$' AS space,
                       '^([0-9]{1,2})([/.-])([0-9]{1,2})([/.-])([0-9]{4})$' AS form))
    WHERE regexp_matches(trimmed, form) AND regexp_extract(trimmed, form, 2) = regexp_extract(trimmed, form, 4)
),
readings AS (
    SELECT separator,
           try_strptime(concat_ws('-', year, second, first), '%Y-%m-%d') IS NOT NULL AS day_reads,
           try_strptime(concat_ws('-', year, first, second), '%Y-%m-%d') IS NOT NULL AS month_reads
    FROM parts
),
counted AS (
    SELECT separator, COUNT(*) AS texts, COUNT(*) FILTER (day_reads AND NOT month_reads) AS day_first,
           COUNT(*) FILTER (month_reads AND NOT day_reads) AS month_first
    FROM readings GROUP BY separator
)
SELECT *, CASE WHEN day_first > 0 AND month_first > 0 THEN 'mixed' WHEN day_first > 0 THEN 'day first'
               WHEN month_first > 0 THEN 'month first' ELSE 'undecided' END AS date_order
FROM counted
