-- with: tall_cube
WITH m AS (
    SELECT version, project, org, resource, measure, period, max(value_num) AS v FROM tall_cube
    WHERE length(period) = 7 AND measure NOT IN ('Day Rate Annual', 'Day Rate Monthly', 'Buy Rate Annual',
                                                 'Buy Rate Monthly', 'Monthly Headcount', 'Presence')
    GROUP BY version, project, org, resource, measure, period
), mm AS (
    SELECT *, TRY_CAST(substr(period, 6, 2) AS INTEGER) AS mo FROM m
), sent AS (
    SELECT version, project, org, resource, measure, substr(period, 1, 4) AS node, v FROM mm WHERE mo BETWEEN 1 AND 12
    UNION ALL
    SELECT version, project, org, resource, measure,
           substr(period, 1, 4) || '-' || lpad(CAST(k AS VARCHAR), 2, '0') || '_YTD', v
    FROM mm, range(1, 13) t(k) WHERE mo BETWEEN 1 AND 12 AND k >= mo
), s AS (
    SELECT version, project, org, resource, measure, period AS node, max(value_num) AS stored FROM tall_cube
    WHERE (regexp_full_match(period, '[0-9]{4}') OR regexp_full_match(period, '[0-9]{4}-[0-9]{2}_YTD'))
      AND measure NOT IN ('Day Rate Annual', 'Day Rate Monthly', 'Buy Rate Annual', 'Buy Rate Monthly',
                          'Monthly Headcount', 'Presence')
    GROUP BY version, project, org, resource, measure, period
), c AS (
    SELECT version, project, org, resource, measure, node, sum(v) AS computed, count(*) AS months
    FROM sent GROUP BY version, project, org, resource, measure, node
)
SELECT s.version, s.project, s.org, s.resource, s.measure, s.node AS period, s.stored, c.computed,
       CAST(coalesce(c.months, 0) AS BIGINT) AS months, s.stored - c.computed AS drift
FROM s LEFT JOIN c ON c.version IS NOT DISTINCT FROM s.version AND c.project IS NOT DISTINCT FROM s.project
     AND c.org IS NOT DISTINCT FROM s.org AND c.resource IS NOT DISTINCT FROM s.resource
     AND c.measure IS NOT DISTINCT FROM s.measure AND c.node = s.node
