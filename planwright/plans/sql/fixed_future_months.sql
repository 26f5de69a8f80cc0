-- with: tall_cube
WITH vals AS (
    SELECT version, project, org, resource, period,
           max(CASE WHEN measure = 'Fixed Revenue Remaining' THEN value_num END) AS remaining,
           max(CASE WHEN measure = 'Consumed Days Value' THEN value_num END) AS consumed
    FROM tall_cube
    WHERE measure IN ('Fixed Revenue Remaining', 'Consumed Days Value') AND length(period) = 7
    GROUP BY version, project, org, resource, period
), prod AS (
    SELECT DISTINCT child_member AS version, current_month AS c FROM version_members WHERE version_type = 'Production'
)
SELECT v.version, v.project, v.org, v.resource, v.period, coalesce(v.remaining, v.consumed) AS value
FROM vals v JOIN prod p ON v.version = p.version
WHERE v.period > p.c AND coalesce(v.remaining, v.consumed) IS NOT NULL
