-- with: tall_cube monthly_pivot enriched_rows monthly_wide
WITH pm AS (
    SELECT version, org, year, resource, period, sum(adjusted_days) AS u, max(working_days) AS cap
    FROM monthly_wide GROUP BY version, org, year, resource, period
)
SELECT version, org, year, sum(u) AS used, sum(cap) AS capacity,
       CASE WHEN sum(cap) <> 0 THEN sum(u) / sum(cap) END AS utilization
FROM pm GROUP BY version, org, year
