-- Members that reach themselves by following one or more edges downward.
WITH RECURSIVE e AS (
    SELECT DISTINCT 'period' AS dimension, parent_member AS parent, child_member AS child FROM period_members WHERE parent_member <> ''
    UNION ALL
    SELECT DISTINCT 'version' AS dimension, parent_member AS parent, child_member AS child FROM version_members WHERE parent_member <> ''
    UNION ALL
    SELECT DISTINCT 'org' AS dimension, parent_member AS parent, child_member AS child FROM org_members WHERE parent_member <> ''
    UNION ALL
    SELECT DISTINCT 'measure' AS dimension, parent_member AS parent, child_member AS child FROM measure_members WHERE parent_member <> ''
    UNION ALL
    SELECT DISTINCT 'project' AS dimension, parent_member AS parent, child_member AS child FROM project_members WHERE parent_member <> ''
    UNION ALL
    SELECT DISTINCT 'resource' AS dimension, parent_member AS parent, child_member AS child FROM resource_members WHERE parent_member <> ''
), reach(dimension, ancestor, member) AS (
    SELECT dimension, parent, child FROM e
    UNION
    SELECT r.dimension, r.ancestor, e.child FROM reach r JOIN e ON e.dimension = r.dimension AND e.parent = r.member
)
SELECT DISTINCT dimension, member FROM reach WHERE ancestor = member
