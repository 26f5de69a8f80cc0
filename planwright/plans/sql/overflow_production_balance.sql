-- with: tall_cube monthly_pivot enriched_rows monthly_wide
WITH fixed AS (SELECT DISTINCT child_member FROM project_members WHERE billing_mode = 'Fixed price'),
tot AS (
    SELECT version, project, org, period, sum(v) AS total, count(*) AS n FROM (
        SELECT version, project, org, resource, period, max(value_num) AS v FROM tall_cube
        WHERE measure = 'Total Production' AND length(period) = 7 AND project IN (SELECT child_member FROM fixed)
        GROUP BY version, project, org, resource, period) t
    GROUP BY version, project, org, period
), nam AS (
    SELECT version, project, org, period, sum(theoretical_production) AS named, count(*) AS n FROM monthly_wide
    WHERE resource <> 'OVERFLOW' AND project IN (SELECT child_member FROM fixed)
    GROUP BY version, project, org, period
), keys AS (SELECT version, project, org, period FROM tot UNION SELECT version, project, org, period FROM nam)
SELECT k.version, k.project, k.org, k.period, coalesce(t.total, 0) AS total, coalesce(n.named, 0) AS named,
       coalesce(t.total, 0) - coalesce(n.named, 0) AS overflow_production
FROM keys k
LEFT JOIN tot t ON t.version IS NOT DISTINCT FROM k.version AND t.project IS NOT DISTINCT FROM k.project
     AND t.org IS NOT DISTINCT FROM k.org AND t.period = k.period
LEFT JOIN nam n ON n.version IS NOT DISTINCT FROM k.version AND n.project IS NOT DISTINCT FROM k.project
     AND n.org IS NOT DISTINCT FROM k.org AND n.period = k.period
