-- Each distinct attrition label with its churn flag and row count.
SELECT attrition_flag,
       CAST(CASE WHEN attrition_flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS is_churned,
       COUNT(*) AS rows
FROM bank_churners
GROUP BY attrition_flag
