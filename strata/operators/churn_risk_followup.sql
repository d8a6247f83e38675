-- What became of the clients of each earlier risk tier.
-- include two_deliveries.part.sql
, standings AS (
    SELECT later, clientnum, MAX(CASE WHEN avg_utilization_ratio < 0.1 AND months_inactive_12_mon > 2 THEN 3
                WHEN avg_utilization_ratio < 0.2 THEN 2 ELSE 1 END) AS tier, MAX(is_churned) AS churned
    FROM both_deliveries GROUP BY later, clientnum
)
SELECT CASE a.tier WHEN 3 THEN 'High Risk' WHEN 2 THEN 'Medium Risk' ELSE 'Low Risk' END AS churn_risk_level,
       COUNT(*) AS clients, CAST(SUM(b.churned) AS BIGINT) AS churned, SUM(b.churned) / COUNT(*) AS churn_rate,
       COUNT(*) FILTER (b.tier > a.tier) AS raised, COUNT(*) FILTER (b.tier < a.tier) AS lowered
FROM standings a JOIN standings b USING (clientnum)
WHERE NOT a.later AND b.later AND a.churned = 0
GROUP BY a.tier
