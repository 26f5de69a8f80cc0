-- Ancestor-member pairs of all six dimensions with fewest edges, number of paths and summed path weight.
-- A self-edge is its own one-edge pair and is never extended.
WITH RECURSIVE e AS (
    SELECT 'period' AS dimension, parent_member AS parent, child_member AS child, TRY_CAST(edge_weight AS DOUBLE) AS w
    FROM (SELECT DISTINCT parent_member, child_member, edge_weight FROM period_members) WHERE parent_member <> ''
    UNION ALL
    SELECT 'version' AS dimension, parent_member AS parent, child_member AS child, TRY_CAST(edge_weight AS DOUBLE) AS w
    FROM (SELECT DISTINCT parent_member, child_member, edge_weight FROM version_members) WHERE parent_member <> ''
    UNION ALL
    SELECT 'org' AS dimension, parent_member AS parent, child_member AS child, TRY_CAST(edge_weight AS DOUBLE) AS w
    FROM (SELECT DISTINCT parent_member, child_member, edge_weight FROM org_members) WHERE parent_member <> ''
    UNION ALL
    SELECT 'measure' AS dimension, parent_member AS parent, child_member AS child, TRY_CAST(edge_weight AS DOUBLE) AS w
    FROM (SELECT DISTINCT parent_member, child_member, edge_weight FROM measure_members) WHERE parent_member <> ''
    UNION ALL
    SELECT 'project' AS dimension, parent_member AS parent, child_member AS child, TRY_CAST(edge_weight AS DOUBLE) AS w
    FROM (SELECT DISTINCT parent_member, child_member, edge_weight FROM project_members) WHERE parent_member <> ''
    UNION ALL
    SELECT 'resource' AS dimension, parent_member AS parent, child_member AS child, TRY_CAST(edge_weight AS DOUBLE) AS w
    FROM (SELECT DISTINCT parent_member, child_member, edge_weight FROM resource_members) WHERE parent_member <> ''
), paths(dimension, ancestor, member, depth, w) AS (
    SELECT dimension, parent, child, 1, w FROM e
    UNION ALL
    SELECT p.dimension, p.ancestor, e.child, p.depth + 1, p.w * e.w
    FROM paths p JOIN e ON e.dimension = p.dimension AND e.parent = p.member
    WHERE e.parent <> e.child AND p.ancestor <> p.member
)
SELECT dimension, ancestor, member, CAST(min(depth) AS INTEGER) AS min_depth, count(*) AS paths, sum(w) AS weight
FROM paths GROUP BY dimension, ancestor, member
