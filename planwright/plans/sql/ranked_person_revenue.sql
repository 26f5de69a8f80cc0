-- with: tall_cube
WITH cur AS (
    SELECT DISTINCT child_member AS version, current_month FROM version_members
    WHERE version_type = 'Production' AND current_month <= '2025-06'
    ORDER BY current_month DESC, version DESC LIMIT 1
), labels AS (
    SELECT DISTINCT child_member AS member, full_name AS label FROM resource_members
    WHERE child_member NOT IN (SELECT parent_member FROM resource_members WHERE parent_member <> '')
), cells AS (
    SELECT * FROM tall_cube
    WHERE measure = 'T&M Revenue' AND version IN (SELECT version FROM cur) AND length(period) = 7
      AND period BETWEEN '2025-01' AND '2025-06'
      AND org IS NOT NULL AND project IS NOT NULL AND resource IS NOT NULL
      AND resource NOT IN ('OVERFLOW', 'Resource~') AND NOT starts_with(resource, 'TBD')
      AND project NOT IN ('1', '~') AND NOT ends_with(org, '-~')
      AND org NOT IN (SELECT parent_member FROM org_members WHERE parent_member IS NOT NULL AND parent_member <> '')
), t AS (
    SELECT l.label, sum(c.value_num) AS total FROM cells c JOIN labels l ON c.resource = l.member GROUP BY l.label
)
SELECT label, total, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, label ASC) AS INTEGER) AS rank FROM t
