-- Every version of the bank customers over two deliveries.
-- include two_deliveries.part.sql
, versions AS (
    SELECT * EXCLUDE (later), CAST(MIN(CASE WHEN later THEN 2 ELSE 1 END) AS INTEGER) AS from_delivery,
           bool_or(later) AS held
    FROM both_deliveries GROUP BY ALL
)
SELECT * EXCLUDE (held),
       CASE WHEN NOT held AND clientnum IN (SELECT clientnum FROM later) THEN 2 END AS replaced_by
FROM versions
