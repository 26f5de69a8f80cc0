-- with: tall_cube monthly_pivot
WITH v AS (SELECT child_member AS version, max(substr(current_month, 1, 4)) AS vy FROM version_members
           GROUP BY child_member)
SELECT p.version, p.project, p.org, p.resource, p.period,
       CASE WHEN substr(p.period, 1, 4) = v.vy THEN
           sum(coalesce(p.t_m_revenue, 0)) OVER (PARTITION BY p.version, p.project, p.org, p.resource, substr(p.period, 1, 4)
                                                 ORDER BY p.period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       ELSE 0 END AS ytd
FROM monthly_pivot p JOIN v ON p.version = v.version
