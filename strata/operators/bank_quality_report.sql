-- Repeated, conflicting and incomplete bank records.
WITH versions AS (
    SELECT clientnum, COUNT(*) AS copies FROM bank_churners GROUP BY clientnum, attrition_flag, customer_age, gender, dependent_count, education_level, marital_status, income_category, card_category, months_on_book, total_relationship_count, months_inactive_12_mon, contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1, total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio, legacy_score_a, legacy_score_b
),
clients AS (SELECT clientnum, COUNT(*) AS versions FROM versions GROUP BY clientnum)
SELECT 'rows_read' AS "check", CAST(COUNT(*) AS BIGINT) AS rows FROM bank_churners
UNION ALL SELECT 'distinct_clients', COUNT(DISTINCT clientnum) FROM bank_churners
UNION ALL SELECT 'repeated_rows', CAST(SUM(copies - 1) AS BIGINT) FROM versions
UNION ALL SELECT 'conflicting_clients', COUNT(*) FROM clients WHERE versions >= 2
UNION ALL SELECT 'nonstandard_label', COUNT(*) FROM bank_churners
          WHERE attrition_flag IS NULL OR attrition_flag NOT IN ('Existing Customer', 'Attrited Customer')
UNION ALL SELECT 'null_utilization', COUNT(*) FROM bank_churners
          WHERE avg_utilization_ratio IS NULL OR isnan(avg_utilization_ratio)
UNION ALL SELECT 'null_inactivity', COUNT(*) FROM bank_churners WHERE months_inactive_12_mon IS NULL
UNION ALL SELECT 'null_age', COUNT(*) FROM bank_churners WHERE customer_age IS NULL
