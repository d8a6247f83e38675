-- Sales per country, with the lines of its spellings.
-- include curated_lines.part.sql
, spellings AS (
    SELECT country AS spelling, COUNT(*) AS lines, SUM(sales) AS sales FROM coffee_sales GROUP BY country
)
SELECT lower(regexp_replace(spelling, '^[\s\v\x{85}\x{2028}\x{2029}\pZ]+|[\s\v\x{85}\x{2028}\x{2029}\pZ]+$', '', 'g')) AS country,
       CAST(SUM(lines) AS BIGINT) AS lines, SUM(sales) AS total_sales, COUNT(*) AS spellings,
       MAX(lines) AS main_spelling_lines
FROM spellings
GROUP BY 1
