-- with: tall_cube
WITH RECURSIVE attrs AS (
    SELECT DISTINCT child_member AS version, current_month, previous_version, version_type FROM version_members
), chain(version, ancestor, depth) AS (
    SELECT version, previous_version, 1 FROM attrs WHERE previous_version IS NOT NULL AND previous_version <> ''
    UNION
    SELECT c.version, a.previous_version, c.depth + 1 FROM chain c JOIN attrs a ON a.version = c.ancestor
    WHERE a.previous_version IS NOT NULL AND a.previous_version <> ''
), vals AS (
    SELECT version, project, org, resource, period, max(value_num) AS value FROM tall_cube
    WHERE measure = 'Fixed Revenue (Cumulative)' AND length(period) = 7
    GROUP BY version, project, org, resource, period
), coords AS (
    SELECT v.* FROM vals v JOIN (SELECT DISTINCT version, current_month FROM attrs WHERE version_type = 'Production') p
      ON v.version = p.version WHERE v.period < p.current_month
), links AS (
    SELECT m.version, m.period, c.ancestor, min(c.depth) AS depth, max(a.current_month) AS acm
    FROM (SELECT DISTINCT version, period FROM coords) m
    JOIN chain c ON c.version = m.version
    LEFT JOIN (SELECT DISTINCT version, current_month FROM attrs) a ON a.version = c.ancestor
    GROUP BY m.version, m.period, c.ancestor
), pick AS (
    SELECT version, period,
           coalesce(arg_min(CASE WHEN acm <= period THEN ancestor END, CASE WHEN acm <= period THEN depth END),
                    arg_max(ancestor, depth)) AS source_version
    FROM links GROUP BY version, period
)
SELECT c.version, c.project, c.org, c.resource, c.period, p.source_version, s.value
FROM coords c
LEFT JOIN pick p ON p.version = c.version AND p.period = c.period
LEFT JOIN vals s ON s.version = p.source_version AND s.project IS NOT DISTINCT FROM c.project
     AND s.org IS NOT DISTINCT FROM c.org AND s.resource IS NOT DISTINCT FROM c.resource AND s.period = c.period
