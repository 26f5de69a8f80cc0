-- with: tall_cube
WITH m AS (
    SELECT version, project, org, resource, period, measure, max(value_num) AS value FROM tall_cube
    WHERE measure IN ('T&M Revenue', 'T&M Days Produced', 'Days Consumed') AND length(period) = 7
    GROUP BY version, project, org, resource, period, measure
), y AS (
    SELECT version, project, org, resource, substr(period, 1, 7) AS period, measure, max(value_num) AS cumulative
    FROM tall_cube
    WHERE measure IN ('T&M Revenue', 'T&M Days Produced', 'Days Consumed') AND length(period) = 11
      AND ends_with(period, '_YTD')
    GROUP BY version, project, org, resource, substr(period, 1, 7), measure
)
SELECT m.version, m.project, m.org, m.resource, m.period, m.measure, m.value, y.cumulative
FROM m LEFT JOIN y ON y.version IS NOT DISTINCT FROM m.version AND y.project IS NOT DISTINCT FROM m.project
     AND y.org IS NOT DISTINCT FROM m.org AND y.resource IS NOT DISTINCT FROM m.resource
     AND y.period = m.period AND y.measure = m.measure
