-- with: tall_cube
-- Stored company and all-bookings totals beside the sum over the distinct leaves below them.
WITH RECURSIVE below(axis, node, member) AS (
    SELECT DISTINCT 'org', parent_member, child_member FROM org_members WHERE parent_member <> ''
    UNION SELECT DISTINCT 'project', '1', child_member FROM project_members WHERE parent_member = '1'
    UNION SELECT b.axis, b.node, e.child_member
    FROM below b JOIN (SELECT 'org' AS axis, parent_member, child_member FROM org_members
                       UNION ALL SELECT 'project', parent_member, child_member FROM project_members) e
      ON e.axis = b.axis AND e.parent_member = b.member
), leaves AS (
    SELECT * FROM below b WHERE NOT EXISTS (
        SELECT 1 FROM org_members o WHERE b.axis = 'org' AND o.parent_member = b.member
        UNION ALL SELECT 1 FROM project_members p WHERE b.axis = 'project' AND p.parent_member = b.member)
), cells AS (
    SELECT version, project, org, resource, period, measure, max(value_num) AS v FROM tall_cube
    WHERE measure IN (SELECT child_member FROM measure_members
                      WHERE parent_member IN ('Revenue', 'Days', 'Remaining', 'Margin', 'Valuation', 'Budget'))
    GROUP BY ALL
), sums AS (
    SELECT l.axis, c.version, CASE WHEN l.axis = 'project' THEN l.node ELSE c.project END AS project,
           CASE WHEN l.axis = 'org' THEN l.node ELSE c.org END AS org, c.resource, c.period, c.measure,
           count(c.v) AS leaves, sum(c.v) AS leaf_sum
    FROM cells c JOIN leaves l ON l.member = CASE WHEN l.axis = 'org' THEN c.org ELSE c.project END
    GROUP BY ALL
), stored AS (
    SELECT 'org' AS axis, * FROM cells WHERE org IN (SELECT parent_member FROM org_members WHERE parent_member <> '')
    UNION ALL SELECT 'project', * FROM cells WHERE project = '1'
)
SELECT s.axis, s.version, s.project, s.org, s.resource, s.period, s.measure, s.v AS stored,
       coalesce(t.leaves, 0) AS leaves, t.leaf_sum, coalesce(s.v, 0) - coalesce(t.leaf_sum, 0) AS drift
FROM stored s LEFT JOIN sums t
  ON s.axis = t.axis AND s.version IS NOT DISTINCT FROM t.version AND s.project IS NOT DISTINCT FROM t.project
 AND s.org IS NOT DISTINCT FROM t.org AND s.resource IS NOT DISTINCT FROM t.resource
 AND s.period IS NOT DISTINCT FROM t.period AND s.measure = t.measure
