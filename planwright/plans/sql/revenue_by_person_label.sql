-- with: tall_cube
WITH cur AS (
    SELECT DISTINCT child_member AS version, current_month FROM version_members
    WHERE version_type = 'Production' AND current_month <= '2025-06'
    ORDER BY current_month DESC, version DESC LIMIT 1
), labels AS (
    SELECT DISTINCT child_member AS member, full_name AS label FROM resource_members
    WHERE child_member NOT IN (SELECT parent_member FROM resource_members WHERE parent_member <> '')
)
SELECT l.label, sum(c.value_num) AS total
FROM tall_cube c JOIN labels l ON c.resource = l.member
WHERE c.measure = 'T&M Revenue' AND c.version IN (SELECT version FROM cur) AND length(c.period) = 7
  AND c.period BETWEEN '2025-01' AND '2025-06'
GROUP BY l.label
