-- Records whose number of copies differs between the two bank deliveries.
WITH bank_rows AS (
    SELECT FALSE AS later, * FROM bank_churners
    UNION ALL BY NAME
    SELECT TRUE AS later, * FROM bank_churners_update
),
records AS (
    SELECT later, clientnum,
           attrition_flag,
           customer_age,
           gender,
           dependent_count,
           education_level,
           marital_status,
           income_category,
           card_category,
           months_on_book,
           total_relationship_count,
           months_inactive_12_mon,
           contacts_count_12_mon,
           CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit + 0.0 END AS credit_limit,
           total_revolving_bal,
           CASE WHEN isnan(avg_open_to_buy) THEN NULL ELSE avg_open_to_buy + 0.0 END AS avg_open_to_buy,
           CASE WHEN isnan(total_amt_chng_q4_q1) THEN NULL ELSE total_amt_chng_q4_q1 + 0.0 END AS total_amt_chng_q4_q1,
           total_trans_amt,
           total_trans_ct,
           CASE WHEN isnan(total_ct_chng_q4_q1) THEN NULL ELSE total_ct_chng_q4_q1 + 0.0 END AS total_ct_chng_q4_q1,
           CASE WHEN isnan(avg_utilization_ratio) THEN NULL ELSE avg_utilization_ratio + 0.0 END AS avg_utilization_ratio
    FROM bank_rows
)
SELECT clientnum, attrition_flag, customer_age, gender, dependent_count, education_level, marital_status,
       income_category, card_category, months_on_book, total_relationship_count, months_inactive_12_mon,
       contacts_count_12_mon, credit_limit, total_revolving_bal, avg_open_to_buy, total_amt_chng_q4_q1,
       total_trans_amt, total_trans_ct, total_ct_chng_q4_q1, avg_utilization_ratio,
       COUNT(*) FILTER (NOT later) AS earlier_copies, COUNT(*) FILTER (later) AS later_copies
FROM records
GROUP BY ALL
HAVING earlier_copies != later_copies
