-- Client numbers delivered more than once, with copies and versions.
WITH versions AS (
    SELECT clientnum, COUNT(*) AS copies FROM bank_churners GROUP BY clientnum, attrition_flag, customer_age, gender, dependent_count, education_level, marital_status, income_category, card_category, months_on_book, total_relationship_count, months_inactive_12_mon, contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1, total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio, legacy_score_a, legacy_score_b
)
SELECT clientnum, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM versions
GROUP BY clientnum
HAVING SUM(copies) > 1
