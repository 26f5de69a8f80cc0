-- with: tall_cube edges
-- Monthly totals of additive measures for every organisation node, from its distinct leaves.
WITH RECURSIVE below(axis, node, member) AS (
    SELECT axis, parent, child FROM edges
    UNION SELECT b.axis, b.node, e.child FROM below b JOIN edges e ON e.axis = b.axis AND e.parent = b.member
), leaf AS (
    SELECT axis, node, member FROM below b
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.axis = b.axis AND e.parent = b.member)
), cells AS (
    SELECT version, period, project, org, resource, measure, max(value_num) AS value FROM tall_cube
    WHERE length(period) = 7 AND measure IN (
        SELECT child_member FROM measure_members
        WHERE parent_member IN ('Revenue', 'Days', 'Remaining', 'Margin', 'Valuation', 'Budget'))
    GROUP BY ALL HAVING max(value_num) IS NOT NULL
), nodes AS (
    SELECT node, member FROM leaf WHERE axis = 'org'
    UNION SELECT child_member, child_member FROM org_members
    WHERE child_member NOT IN (SELECT parent_member FROM org_members WHERE parent_member <> '')
)
SELECT node, version, period, measure, sum(value) AS total, count(*) AS cells
FROM cells JOIN nodes ON nodes.member = org GROUP BY ALL
