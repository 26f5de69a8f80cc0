-- with: tall_cube edges
-- Stored totals that share version, period and measure with leaf cells below them.
WITH RECURSIVE below(axis, node, member) AS (
    SELECT axis, parent, child FROM edges
    UNION SELECT b.axis, b.node, e.child FROM below b JOIN edges e ON e.axis = b.axis AND e.parent = b.member
), leaf AS (
    SELECT axis, node, member FROM below b
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.axis = b.axis AND e.parent = b.member)
), rows AS (
    SELECT 'org' AS axis, version, period, measure, org AS member, value_num FROM tall_cube
    UNION ALL SELECT 'project', version, period, measure, project, value_num FROM tall_cube
    UNION ALL SELECT 'resource', version, period, measure, resource, value_num FROM tall_cube
), sums AS (
    SELECT axis, version, period, measure, member, count(*) AS n, sum(value_num) AS value FROM rows GROUP BY ALL
)
SELECT t.axis, t.version, t.period, t.measure, t.member, t.n AS total_rows, t.value AS total_value,
       CAST(sum(s.n) AS BIGINT) AS leaf_rows, sum(s.value) AS leaf_value
FROM sums t JOIN leaf ON leaf.axis = t.axis AND leaf.node = t.member
JOIN sums s ON s.axis = t.axis AND s.member = leaf.member AND s.version IS NOT DISTINCT FROM t.version
           AND s.period = t.period AND s.measure IS NOT DISTINCT FROM t.measure
GROUP BY ALL
