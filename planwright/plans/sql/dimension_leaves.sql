-- Leaf members of every dimension.
SELECT DISTINCT 'period' AS dimension, child_member AS member FROM period_members
WHERE child_member NOT IN (SELECT parent_member FROM period_members WHERE parent_member <> '')
UNION ALL
SELECT DISTINCT 'version', child_member FROM version_members
WHERE child_member NOT IN (SELECT parent_member FROM version_members WHERE parent_member <> '')
UNION ALL
SELECT DISTINCT 'org', child_member FROM org_members
WHERE child_member NOT IN (SELECT parent_member FROM org_members WHERE parent_member <> '')
UNION ALL
SELECT DISTINCT 'measure', child_member FROM measure_members
WHERE child_member NOT IN (SELECT parent_member FROM measure_members WHERE parent_member <> '')
UNION ALL
SELECT DISTINCT 'project', child_member FROM project_members
WHERE child_member NOT IN (SELECT parent_member FROM project_members WHERE parent_member <> '')
UNION ALL
SELECT DISTINCT 'resource', child_member FROM resource_members
WHERE child_member NOT IN (SELECT parent_member FROM resource_members WHERE parent_member <> '')
