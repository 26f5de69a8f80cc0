-- with: tall_cube monthly_pivot
-- Work left per forecast and project, beside the previous forecast's, and the part after the project's end.
WITH versions AS (
    SELECT child_member AS version, max(current_month) AS c, max(previous_version) AS prev
    FROM version_members GROUP BY child_member HAVING max(version_type) = 'Production'
), projects AS (
    SELECT child_member AS project, max(client_name) AS client_name, substr(nullif(max(end_date), ''), 1, 7) AS last_month
    FROM project_members GROUP BY child_member
), work AS (
    SELECT version, project, period,
           coalesce(t_m_revenue_remaining, 0) + coalesce(fixed_revenue_remaining, 0) AS revenue,
           coalesce(t_m_days_remaining, 0) + coalesce(fixed_days_remaining, 0) AS days
    FROM monthly_pivot
    WHERE coalesce(t_m_revenue_remaining, fixed_revenue_remaining, t_m_days_remaining, fixed_days_remaining) IS NOT NULL
      AND project <> '1' AND org IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM org_members o WHERE o.parent_member = org)
), sums AS (
    SELECT v.version, w.project, p.client_name,
           coalesce(sum(w.revenue) FILTER (w.version = v.version), 0) AS remaining_revenue,
           coalesce(sum(w.days) FILTER (w.version = v.version), 0) AS remaining_days,
           coalesce(sum(w.revenue) FILTER (w.version = v.prev), 0) AS previous_revenue,
           coalesce(sum(w.revenue) FILTER (w.version = v.version AND w.period > p.last_month), 0) AS late_revenue
    FROM versions v JOIN work w ON w.version IN (v.version, v.prev) AND w.period > v.c
    LEFT JOIN projects p ON p.project = w.project GROUP BY ALL
)
SELECT version, project, client_name, remaining_revenue, remaining_days, previous_revenue,
       remaining_revenue - previous_revenue AS change, late_revenue
FROM sums
