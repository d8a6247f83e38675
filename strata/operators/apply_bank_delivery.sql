-- Curated customers after the later delivery.
-- include two_deliveries.part.sql
SELECT * FROM earlier WHERE clientnum NOT IN (SELECT clientnum FROM later)
UNION ALL
SELECT * FROM later
