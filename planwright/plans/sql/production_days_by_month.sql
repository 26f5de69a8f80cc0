-- with: tall_cube
-- Production days per cell and month; months before a version's own are taken from its predecessor, version by version.
WITH RECURSIVE versions AS (
    SELECT child_member AS version, max(current_month) AS c, max(previous_version) AS prev
    FROM version_members GROUP BY child_member HAVING max(version_type) = 'Production'
), v AS (
    SELECT version, project, org, resource, period,
           max(value_num) FILTER (measure = 'T&M Days Produced') AS tm,
           max(value_num) FILTER (measure = 'Fixed Days (Cumulative)') AS cum,
           max(value_num) FILTER (measure = 'Fixed Days Remaining') AS rem,
           max(value_num) FILTER (measure = 'Days Consumed') AS used
    FROM tall_cube WHERE length(period) = 7 GROUP BY ALL
), fixed_cells AS (
    SELECT v.*, c, strftime(CAST(c || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS before
    FROM v JOIN versions USING (version)
    WHERE project IN (SELECT child_member FROM project_members WHERE billing_mode = 'Fixed price')
), own AS (
    SELECT version, project, org, resource, c AS period,
           coalesce(max(cum) FILTER (period = c), 0) - coalesce(max(cum) FILTER (period = before), 0) AS fixed
    FROM fixed_cells WHERE period IN (c, before) AND cum IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT version, project, org, resource, period, coalesce(rem, used)
    FROM fixed_cells WHERE period > c AND coalesce(rem, used) IS NOT NULL
), walk AS (
    SELECT * FROM own
    UNION ALL
    SELECT n.version, w.project, w.org, w.resource, w.period, w.fixed
    FROM walk w JOIN versions n ON n.prev = w.version AND w.period < n.c
), days AS (
    SELECT version, project, org, resource, period, max(tm) AS tm_days, max(fixed) AS fixed_days
    FROM (SELECT version, project, org, resource, period, tm, NULL AS fixed FROM v
          WHERE tm IS NOT NULL AND version IN (SELECT version FROM versions)
          UNION ALL SELECT version, project, org, resource, period, NULL, fixed FROM walk)
    GROUP BY ALL
), totals AS (
    SELECT d.*, coalesce(tm_days, 0) + coalesce(fixed_days, 0) AS total_days,
           substr(period, 1, 4) AS y, substr(c, 1, 4) AS vy
    FROM days d JOIN versions USING (version)
)
SELECT version, project, org, resource, period, tm_days, fixed_days, total_days,
       CASE WHEN y = vy THEN sum(total_days) OVER (cell ORDER BY period) ELSE 0 END AS ytd,
       CASE WHEN period NOT LIKE '%-12' THEN
           coalesce(sum(total_days) OVER (cell ORDER BY period ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) END AS to_go,
       CASE WHEN y = vy THEN sum(total_days) OVER cell END AS forecast
FROM totals
WINDOW cell AS (PARTITION BY version, project, org, resource, y)
