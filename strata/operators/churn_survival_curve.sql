-- Share of clients still present after each month on book, per card category.
WITH clients AS (
    SELECT card_category, clientnum, MAX(months_on_book) AS months,
           MAX(CASE WHEN attrition_flag = 'Existing Customer' THEN 0 ELSE 1 END) AS left_bank
    FROM bank_churners WHERE months_on_book IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT m.card_category, m.months, COUNT(*) AS at_risk,
           COUNT(*) FILTER (c.months = m.months AND c.left_bank = 1) AS churned
    FROM (SELECT DISTINCT card_category, months FROM clients) m
    JOIN clients c ON c.card_category IS NOT DISTINCT FROM m.card_category AND c.months >= m.months
    GROUP BY ALL
)
SELECT s.card_category, s.months AS months_on_book, s.at_risk, s.churned,
       product(1 - e.churned / e.at_risk) AS survival
FROM steps s JOIN steps e ON e.card_category IS NOT DISTINCT FROM s.card_category AND e.months <= s.months
GROUP BY ALL
