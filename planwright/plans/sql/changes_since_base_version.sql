-- with: tall_cube
-- Differences between every version's cells and those of the version it is based on.
WITH cells AS (
    SELECT version, period, project, org, resource, measure, max(value_num) AS value FROM tall_cube
    WHERE version IS NOT NULL GROUP BY ALL HAVING max(value_num) IS NOT NULL
), bases AS (
    SELECT child_member AS version, nullif(max(previous_version), '') AS base_version FROM version_members GROUP BY ALL
), named AS (
    SELECT version, base_version FROM bases
    UNION ALL SELECT DISTINCT version, NULL FROM cells WHERE version NOT IN (SELECT version FROM bases)
), own AS (SELECT n.version AS v, c.* FROM named n JOIN cells c ON c.version = n.version),
old AS (SELECT n.version AS v, c.* FROM named n JOIN cells c ON c.version = n.base_version),
compared AS (
    SELECT coalesce(a.v, b.v) AS version, coalesce(a.period, b.period) AS period, coalesce(a.project, b.project) AS project,
           coalesce(a.org, b.org) AS org, coalesce(a.resource, b.resource) AS resource, coalesce(a.measure, b.measure) AS measure,
           b.value AS old_value, a.value
    FROM own a FULL JOIN old b
      ON a.v = b.v AND a.period = b.period AND a.project IS NOT DISTINCT FROM b.project AND a.org IS NOT DISTINCT FROM b.org
     AND a.resource IS NOT DISTINCT FROM b.resource AND a.measure IS NOT DISTINCT FROM b.measure
)
SELECT version, base_version, period, project, org, resource, measure,
       CASE WHEN old_value IS NULL THEN 'added' WHEN value IS NULL THEN 'removed' ELSE 'changed' END AS change, old_value, value
FROM compared JOIN named USING (version) WHERE old_value IS DISTINCT FROM value
