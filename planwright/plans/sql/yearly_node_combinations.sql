-- with: tall_cube monthly_pivot edges
-- Yearly revenue and days of every combination of organisation, project and resource nodes.
WITH RECURSIVE below(axis, node, member) AS (
    SELECT axis, parent, child FROM edges
    UNION SELECT b.axis, b.node, e.child FROM below b JOIN edges e ON e.axis = b.axis AND e.parent = b.member
), leaf AS (
    SELECT axis, node, member FROM below b
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.axis = b.axis AND e.parent = b.member)
), years AS (
    SELECT version, left(period, 4) AS year, org, project, resource, sum(t_m_revenue) AS revenue, sum(t_m_days_produced) AS days
    FROM monthly_pivot WHERE coalesce(t_m_revenue, t_m_days_produced) IS NOT NULL GROUP BY ALL
)
SELECT version, year, o.node AS org_node, p.node AS project_node, r.node AS resource_node, sum(revenue) AS revenue, sum(days) AS days,
       CASE WHEN sum(days) <> 0 THEN sum(revenue) / sum(days) END AS day_rate
FROM years y
JOIN leaf o ON o.axis = 'org' AND o.member = y.org
JOIN leaf p ON p.axis = 'project' AND p.member = y.project
JOIN leaf r ON r.axis = 'resource' AND r.member = y.resource
GROUP BY ALL
