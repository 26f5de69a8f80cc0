-- with: tall_cube monthly_pivot
-- Effects that lead from each unit's previous revenue forecast for the year to the current one.
WITH versions AS (
    SELECT child_member AS version, max(current_month) AS c, max(previous_version) AS previous_version
    FROM version_members GROUP BY ALL HAVING max(version_type) = 'Production' AND max(previous_version) <> ''
), work AS (
    SELECT version, left(period, 4) AS year, org, project, resource, sum(t_m_revenue) AS r, sum(t_m_days_produced) AS d
    FROM monthly_pivot
    WHERE project <> '1' AND org IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM org_members o WHERE o.parent_member = org)
    GROUP BY ALL
), pairs AS (
    SELECT v.version, v.previous_version, w.org, w.project, w.resource,
           max(r) FILTER (w.version = v.version) AS r1, max(r) FILTER (w.version = v.previous_version) AS r0,
           max(d) FILTER (w.version = v.version) AS d1, max(d) FILTER (w.version = v.previous_version) AS d0
    FROM versions v JOIN work w ON w.year = left(v.c, 4) AND w.version IN (v.version, v.previous_version)
    GROUP BY ALL
)
SELECT version, org, previous_version, round(coalesce(sum(r0), 0), 2) AS previous,
       round(coalesce(sum((d1 - d0) * r0 / d0) FILTER (r1 IS NOT NULL AND d1 > 0 AND d0 > 0), 0), 2) AS days_effect,
       round(coalesce(sum((r1 / d1 - r0 / d0) * d1) FILTER (r1 IS NOT NULL AND d1 > 0 AND d0 > 0), 0), 2) AS rate_effect,
       round(coalesce(sum(r1) FILTER (r0 IS NULL), 0), 2) AS new_work,
       round(coalesce(sum(-r0) FILTER (r1 IS NULL), 0), 2) AS lost_work,
       round(coalesce(sum(r1 - r0) FILTER (NOT coalesce(d1 > 0 AND d0 > 0, false)), 0), 2) AS other,
       round(coalesce(sum(r1), 0), 2) AS current
FROM pairs WHERE coalesce(r1, r0) IS NOT NULL GROUP BY ALL
