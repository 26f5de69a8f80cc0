-- with: tall_cube monthly_pivot
-- Open days of projects and idle days of people laid along one line per forecast, unit and month.
WITH people AS (
    SELECT r.child_member AS resource, max(r.start_date) AS first_day, nullif(max(r.end_date), '') AS last_day, max(r.org_unit) AS org,
           (SELECT max(o.country) FROM org_members o WHERE o.child_member = max(r.org_unit)) AS country
    FROM resource_members r GROUP BY r.child_member HAVING max(r.start_date) <> ''
), rows AS (
    SELECT * FROM monthly_pivot
    WHERE project <> '1' AND org IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM org_members o WHERE o.parent_member = org)
), versions AS (
    SELECT child_member AS version, max(current_month) AS c FROM version_members GROUP BY ALL HAVING max(version_type) = 'Production'
), open AS (
    SELECT version, org, period, project, CAST(round(sum(days_booked) * 100) AS BIGINT) AS n
    FROM rows JOIN versions USING (version)
    WHERE period > c AND project <> 'LEAVE' AND (resource = 'OVERFLOW' OR resource LIKE 'TBD%')
    GROUP BY ALL HAVING round(sum(days_booked) * 100) > 0
), load AS (
    SELECT version, resource, period, coalesce(sum(days_booked) FILTER (project <> 'LEAVE'), 0)
           + coalesce(sum(absence_days) FILTER (project = 'LEAVE'), 0) AS used
    FROM rows GROUP BY ALL
), days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2015-01-01', DATE '2041-01-01', INTERVAL 1 DAY) t(d) WHERE isodow(d) < 6
), capacity AS (
    SELECT p.resource, p.org, strftime(d.day, '%Y-%m') AS period, count(*) AS capacity
    FROM people p JOIN days d ON d.day >= CAST(p.first_day AS DATE) AND (p.last_day IS NULL OR d.day <= CAST(p.last_day AS DATE))
    WHERE NOT EXISTS (SELECT 1 FROM public_holidays h WHERE h.country = p.country AND h.holiday_date = d.day)
    GROUP BY ALL
), idle AS (
    SELECT g.version, g.org, g.period, c.resource, CAST(round((capacity - coalesce(used, 0)) * 100) AS BIGINT) AS n
    FROM (SELECT DISTINCT version, org, period FROM open) g JOIN capacity c USING (org, period)
    LEFT JOIN load l ON l.version = g.version AND l.resource = c.resource AND l.period = g.period
    WHERE round((capacity - coalesce(used, 0)) * 100) > 0
), work_line AS (
    SELECT *, sum(n) OVER (PARTITION BY version, org, period ORDER BY n DESC, project) AS b FROM open
), people_line AS (
    SELECT *, sum(n) OVER (PARTITION BY version, org, period ORDER BY n DESC, resource) AS b FROM idle
)
SELECT version, org, period, resource, project, (least(w.b, p.b) - greatest(w.b - w.n, p.b - p.n)) / 100 AS days
FROM work_line w JOIN people_line p USING (version, org, period)
WHERE least(w.b, p.b) > greatest(w.b - w.n, p.b - p.n)
