-- How clients' values differ between the deliveries, per column.
-- include two_deliveries.part.sql
, compared AS (
    SELECT * FROM both_deliveries
    WHERE clientnum IN (SELECT clientnum FROM earlier) AND clientnum IN (SELECT clientnum FROM later)
),
cells AS (
    SELECT clientnum, later, column_name, cell.value AS value, cell.number AS number
    FROM (UNPIVOT (SELECT clientnum, later, {'value': CAST(is_churned AS VARCHAR), 'number': CAST(is_churned AS DOUBLE)} AS is_churned,
        {'value': CAST(customer_age AS VARCHAR), 'number': CAST(customer_age AS DOUBLE)} AS customer_age,
        {'value': CAST(gender AS VARCHAR), 'number': CAST(NULL AS DOUBLE)} AS gender,
        {'value': CAST(dependent_count AS VARCHAR), 'number': CAST(dependent_count AS DOUBLE)} AS dependent_count,
        {'value': CAST(education_level AS VARCHAR), 'number': CAST(NULL AS DOUBLE)} AS education_level,
        {'value': CAST(marital_status AS VARCHAR), 'number': CAST(NULL AS DOUBLE)} AS marital_status,
        {'value': CAST(income_category AS VARCHAR), 'number': CAST(NULL AS DOUBLE)} AS income_category,
        {'value': CAST(card_category AS VARCHAR), 'number': CAST(NULL AS DOUBLE)} AS card_category,
        {'value': CAST(months_on_book AS VARCHAR), 'number': CAST(months_on_book AS DOUBLE)} AS months_on_book,
        {'value': CAST(total_relationship_count AS VARCHAR), 'number': CAST(total_relationship_count AS DOUBLE)} AS total_relationship_count,
        {'value': CAST(months_inactive_12_mon AS VARCHAR), 'number': CAST(months_inactive_12_mon AS DOUBLE)} AS months_inactive_12_mon,
        {'value': CAST(contacts_count_12_mon AS VARCHAR), 'number': CAST(contacts_count_12_mon AS DOUBLE)} AS contacts_count_12_mon,
        {'value': CAST(credit_limit AS VARCHAR), 'number': CAST(credit_limit AS DOUBLE)} AS credit_limit,
        {'value': CAST(total_revolving_bal AS VARCHAR), 'number': CAST(total_revolving_bal AS DOUBLE)} AS total_revolving_bal,
        {'value': CAST(avg_open_to_buy AS VARCHAR), 'number': CAST(avg_open_to_buy AS DOUBLE)} AS avg_open_to_buy,
        {'value': CAST(total_amt_chng_q4_q1 AS VARCHAR), 'number': CAST(total_amt_chng_q4_q1 AS DOUBLE)} AS total_amt_chng_q4_q1,
        {'value': CAST(total_trans_amt AS VARCHAR), 'number': CAST(total_trans_amt AS DOUBLE)} AS total_trans_amt,
        {'value': CAST(total_trans_ct AS VARCHAR), 'number': CAST(total_trans_ct AS DOUBLE)} AS total_trans_ct,
        {'value': CAST(total_ct_chng_q4_q1 AS VARCHAR), 'number': CAST(total_ct_chng_q4_q1 AS DOUBLE)} AS total_ct_chng_q4_q1,
        {'value': CAST(avg_utilization_ratio AS VARCHAR), 'number': CAST(avg_utilization_ratio AS DOUBLE)} AS avg_utilization_ratio
          FROM compared) ON COLUMNS(* EXCLUDE (clientnum, later)) INTO NAME column_name VALUE cell)
),
clients AS (
    SELECT clientnum, column_name,
           list_sort(list(DISTINCT coalesce('=' || value, 'none')) FILTER (NOT later)) AS before,
           list_sort(list(DISTINCT coalesce('=' || value, 'none')) FILTER (later)) AS after,
           MIN(number) FILTER (NOT later) AS least_before, MAX(number) FILTER (NOT later) AS most_before,
           MIN(number) FILTER (later) AS least_after, MAX(number) FILTER (later) AS most_after
    FROM cells GROUP BY clientnum, column_name
)
SELECT column_name, COUNT(*) AS clients, COUNT(*) FILTER (before <> after) AS changed,
       COUNT(*) FILTER (before = ['none'] AND after <> ['none']) AS filled,
       COUNT(*) FILTER (before <> ['none'] AND after = ['none']) AS emptied,
       CASE WHEN column_name NOT IN ('gender', 'education_level', 'marital_status', 'income_category', 'card_category')
            THEN COUNT(*) FILTER (least_after > most_before) END AS increased,
       CASE WHEN column_name NOT IN ('gender', 'education_level', 'marital_status', 'income_category', 'card_category')
            THEN COUNT(*) FILTER (most_after < least_before) END AS decreased
FROM clients GROUP BY column_name
