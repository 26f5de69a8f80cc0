-- Members reachable from 'Group Total' with the shortest depth.
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent_member AS parent, child_member AS child FROM org_members WHERE parent_member <> ''
), walk(member, depth) AS (
    SELECT 'Group Total', 0
    UNION
    SELECT e.child, w.depth + 1 FROM walk w JOIN edges e ON e.parent = w.member
)
SELECT member, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY member
