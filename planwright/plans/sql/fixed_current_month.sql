-- with: tall_cube
WITH vals AS (
    SELECT version, project, org, resource, period, max(value_num) AS value FROM tall_cube
    WHERE measure = 'Fixed Revenue (Cumulative)' AND length(period) = 7
    GROUP BY version, project, org, resource, period
), prod AS (
    SELECT DISTINCT child_member AS version, current_month AS c,
           strftime(CAST(current_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev
    FROM version_members WHERE version_type = 'Production'
)
SELECT v.version, v.project, v.org, v.resource, p.c AS period,
       coalesce(sum(CASE WHEN v.period = p.c THEN v.value END), 0)
       - coalesce(sum(CASE WHEN v.period = p.prev THEN v.value END), 0) AS value
FROM vals v JOIN prod p ON v.version = p.version
WHERE v.period = p.c OR v.period = p.prev
GROUP BY v.version, v.project, v.org, v.resource, p.c
