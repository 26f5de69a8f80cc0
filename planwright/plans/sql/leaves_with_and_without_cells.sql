-- with: tall_cube
WITH leaves AS (
    SELECT DISTINCT 'period' AS dimension, child_member AS member FROM period_members
    WHERE child_member NOT IN (SELECT parent_member FROM period_members WHERE parent_member <> '')
    UNION ALL
    SELECT DISTINCT 'version' AS dimension, child_member AS member FROM version_members
    WHERE child_member NOT IN (SELECT parent_member FROM version_members WHERE parent_member <> '')
    UNION ALL
    SELECT DISTINCT 'org' AS dimension, child_member AS member FROM org_members
    WHERE child_member NOT IN (SELECT parent_member FROM org_members WHERE parent_member <> '')
    UNION ALL
    SELECT DISTINCT 'measure' AS dimension, child_member AS member FROM measure_members
    WHERE child_member NOT IN (SELECT parent_member FROM measure_members WHERE parent_member <> '')
    UNION ALL
    SELECT DISTINCT 'project' AS dimension, child_member AS member FROM project_members
    WHERE child_member NOT IN (SELECT parent_member FROM project_members WHERE parent_member <> '')
    UNION ALL
    SELECT DISTINCT 'resource' AS dimension, child_member AS member FROM resource_members
    WHERE child_member NOT IN (SELECT parent_member FROM resource_members WHERE parent_member <> '')
), used(dimension, member) AS (
    SELECT 'period', period FROM tall_cube WHERE version = 'FC_2025_06'
    UNION
    SELECT 'version', version FROM tall_cube WHERE version = 'FC_2025_06'
    UNION
    SELECT 'org', org FROM tall_cube WHERE version = 'FC_2025_06'
    UNION
    SELECT 'measure', measure FROM tall_cube WHERE version = 'FC_2025_06'
    UNION
    SELECT 'project', project FROM tall_cube WHERE version = 'FC_2025_06'
    UNION
    SELECT 'resource', resource FROM tall_cube WHERE version = 'FC_2025_06'
)
SELECT l.dimension, count(*) AS leaves, count(u.member) AS with_facts, count(*) - count(u.member) AS without_facts
FROM leaves l LEFT JOIN used u ON u.dimension = l.dimension AND u.member = l.member
GROUP BY l.dimension
