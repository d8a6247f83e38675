-- Churn rate per card and income category.
WITH bank_customers AS (
    SELECT clientnum,
           CAST(CASE WHEN attrition_flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS is_churned,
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
           CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit,
           total_revolving_bal,
           CASE WHEN isnan(avg_open_to_buy) THEN NULL ELSE avg_open_to_buy END AS avg_open_to_buy,
           CASE WHEN isnan(total_amt_chng_q4_q1) THEN NULL ELSE total_amt_chng_q4_q1 END AS total_amt_chng_q4_q1,
           total_trans_amt,
           total_trans_ct,
           CASE WHEN isnan(total_ct_chng_q4_q1) THEN NULL ELSE total_ct_chng_q4_q1 END AS total_ct_chng_q4_q1,
           CASE WHEN isnan(avg_utilization_ratio) THEN NULL ELSE avg_utilization_ratio END AS avg_utilization_ratio
    FROM bank_churners
)
SELECT card_category, income_category, COUNT(*) AS customers,
       CAST(SUM(CASE WHEN is_churned = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churned,
       SUM(CASE WHEN is_churned = 1 THEN 1 ELSE 0 END) / COUNT(*) AS churn_rate
FROM bank_customers
GROUP BY card_category, income_category
