-- with: tall_cube
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent_member AS parent, child_member AS child, TRY_CAST(edge_weight AS DOUBLE) AS w
    FROM org_members WHERE parent_member <> ''
), paths(node, member, w, depth) AS (
    SELECT parent, child, w, 1 FROM edges
    UNION ALL
    SELECT p.node, e.child, p.w * e.w, p.depth + 1 FROM paths p JOIN edges e ON e.parent = p.member
), leaves AS (
    SELECT DISTINCT child_member AS member FROM org_members
    WHERE child_member NOT IN (SELECT parent_member FROM org_members WHERE parent_member <> '')
), links AS (
    SELECT node, member, sum(w) AS w FROM paths WHERE member IN (SELECT member FROM leaves) GROUP BY node, member
), per_leaf AS (
    SELECT org, version, period, sum(value_num) AS v FROM tall_cube
    WHERE measure = 'T&M Revenue' AND length(period) = 7 GROUP BY org, version, period
)
SELECT l.node, c.version, c.period, sum(c.v * l.w) AS value
FROM per_leaf c JOIN links l ON c.org = l.member
GROUP BY l.node, c.version, c.period
