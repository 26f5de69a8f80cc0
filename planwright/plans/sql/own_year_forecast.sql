-- with: tall_cube monthly_pivot
WITH v AS (
    SELECT DISTINCT child_member AS version, current_month AS c, substr(current_month, 1, 4) AS year
    FROM version_members WHERE version_type = 'Production'
)
SELECT p.version, p.project, p.org, p.resource, v.year,
       sum(CASE WHEN p.period <= v.c THEN coalesce(p.t_m_revenue, 0) ELSE 0 END) AS ytd,
       sum(CASE WHEN p.period > v.c THEN coalesce(p.t_m_revenue, 0) ELSE 0 END) AS ytg,
       sum(coalesce(p.t_m_revenue, 0)) AS forecast
FROM monthly_pivot p JOIN v ON p.version = v.version
WHERE substr(p.period, 1, 4) = v.year
GROUP BY p.version, p.project, p.org, p.resource, v.year
