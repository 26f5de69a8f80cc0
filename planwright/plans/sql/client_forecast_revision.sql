-- with: tall_cube monthly_pivot
WITH links AS (
    SELECT DISTINCT child_member AS v, previous_version AS p FROM version_members
    WHERE child_member = 'FC_2025_06' AND previous_version IS NOT NULL AND previous_version <> ''
), cur AS (
    SELECT x.period, x.project, x.org, x.resource, x.t_m_revenue AS value
    FROM monthly_pivot x JOIN links l ON x.version = l.v WHERE x.period LIKE '2025%'
), prev AS (
    SELECT x.period, x.project, x.org, x.resource, x.t_m_revenue AS previous_value
    FROM monthly_pivot x JOIN links l ON x.version = l.p WHERE x.period LIKE '2025%'
), cmp AS (
    SELECT coalesce(c.project, p.project) AS project, c.value, p.previous_value
    FROM cur c FULL OUTER JOIN prev p ON c.period = p.period AND c.project IS NOT DISTINCT FROM p.project
         AND c.org IS NOT DISTINCT FROM p.org AND c.resource IS NOT DISTINCT FROM p.resource
), clients AS (SELECT DISTINCT child_member, client_name FROM project_members)
SELECT cl.client_name, coalesce(sum(cmp.value), 0) AS current, coalesce(sum(cmp.previous_value), 0) AS previous,
       coalesce(sum(cmp.value), 0) - coalesce(sum(cmp.previous_value), 0) AS revision
FROM cmp LEFT JOIN clients cl ON cmp.project = cl.child_member
GROUP BY cl.client_name
