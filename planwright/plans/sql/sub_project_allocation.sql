-- with: tall_cube
WITH projects AS (
    SELECT DISTINCT child_member FROM project_members WHERE is_project = '1'
), sub AS (
    SELECT parent_member AS parent, child_member AS child, bool_or(end_date = '') AS open,
           max(CASE WHEN end_date <> '' THEN substr(end_date, 1, 7) END) AS end_month
    FROM project_members WHERE parent_member IN (SELECT child_member FROM projects)
    GROUP BY parent_member, child_member
), prod AS (
    SELECT DISTINCT child_member AS version, current_month AS c FROM version_members WHERE version_type = 'Production'
), vals AS (
    SELECT version, project, org, resource, period, max(value_num) AS value FROM tall_cube
    WHERE measure = 'Fixed Revenue Remaining' AND length(period) = 7
    GROUP BY version, project, org, resource, period
), facts AS (
    SELECT v.*, p.c FROM vals v JOIN prod p ON v.version = p.version
    WHERE v.project IN (SELECT parent FROM sub)
), joined AS (
    SELECT f.*, s.child FROM facts f LEFT JOIN sub s ON s.parent = f.project AND (s.open OR s.end_month >= f.c)
)
SELECT version, period, org, resource, coalesce(child, project) AS project, project AS parent_project,
       CASE WHEN count(child) OVER w > 0 THEN value / count(child) OVER w ELSE value END AS value
FROM joined
WINDOW w AS (PARTITION BY version, period, org, resource, project)
