-- with: tall_cube
WITH leaves AS (
    SELECT 'period' AS axis, child_member AS member FROM period_members
    WHERE child_member NOT IN (SELECT parent_member FROM period_members WHERE parent_member <> '')
    UNION ALL SELECT 'version', child_member FROM version_members
    WHERE child_member NOT IN (SELECT parent_member FROM version_members WHERE parent_member <> '')
    UNION ALL SELECT 'project', child_member FROM project_members
    WHERE child_member NOT IN (SELECT parent_member FROM project_members WHERE parent_member <> '')
    UNION ALL SELECT 'org', child_member FROM org_members
    WHERE child_member NOT IN (SELECT parent_member FROM org_members WHERE parent_member <> '')
    UNION ALL SELECT 'resource', child_member FROM resource_members
    WHERE child_member NOT IN (SELECT parent_member FROM resource_members WHERE parent_member <> '')
    UNION ALL SELECT 'measure', child_member FROM measure_members
    WHERE child_member NOT IN (SELECT parent_member FROM measure_members WHERE parent_member <> '')
)
SELECT * FROM tall_cube
WHERE value_num IS NOT NULL AND value_num <> 0
  AND period IN (SELECT member FROM leaves WHERE axis = 'period')
  AND version IN (SELECT member FROM leaves WHERE axis = 'version')
  AND project IN (SELECT member FROM leaves WHERE axis = 'project')
  AND org IN (SELECT member FROM leaves WHERE axis = 'org')
  AND resource IN (SELECT member FROM leaves WHERE axis = 'resource')
  AND measure IN (SELECT member FROM leaves WHERE axis = 'measure')
