-- with: tall_cube
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent_member AS parent, child_member AS child FROM org_members WHERE parent_member <> ''
), reach(node, member) AS (
    SELECT parent, child FROM edges
    UNION
    SELECT r.node, e.child FROM reach r JOIN edges e ON e.parent = r.member
), leaves AS (
    SELECT DISTINCT child_member AS member FROM org_members
    WHERE child_member NOT IN (SELECT parent_member FROM org_members WHERE parent_member <> '')
), links AS (
    SELECT DISTINCT node, member FROM reach WHERE member IN (SELECT member FROM leaves)
)
SELECT l.node, c.version, c.period, sum(c.value_num) AS value
FROM tall_cube c JOIN links l ON c.org = l.member
WHERE c.measure = 'T&M Revenue' AND length(c.period) = 7
GROUP BY l.node, c.version, c.period
