-- with: tall_cube monthly_pivot
WITH links AS (
    SELECT DISTINCT child_member AS v, previous_version AS p FROM version_members
    WHERE previous_version IS NOT NULL AND previous_version <> ''
), cur AS (
    SELECT l.v AS version, l.p AS previous_version, x.period, x.project, x.org, x.resource, x.t_m_revenue AS value
    FROM monthly_pivot x JOIN links l ON x.version = l.v
), prev AS (
    SELECT l.v AS version, l.p AS previous_version, x.period, x.project, x.org, x.resource, x.t_m_revenue AS previous_value
    FROM monthly_pivot x JOIN links l ON x.version = l.p
)
SELECT coalesce(c.version, p.version) AS version, coalesce(c.previous_version, p.previous_version) AS previous_version,
       coalesce(c.period, p.period) AS period, coalesce(c.project, p.project) AS project,
       coalesce(c.org, p.org) AS org, coalesce(c.resource, p.resource) AS resource,
       c.value, p.previous_value, coalesce(c.value, 0) - coalesce(p.previous_value, 0) AS revision
FROM cur c FULL OUTER JOIN prev p ON c.version = p.version AND c.period = p.period
     AND c.project IS NOT DISTINCT FROM p.project AND c.org IS NOT DISTINCT FROM p.org
     AND c.resource IS NOT DISTINCT FROM p.resource
