-- with: tall_cube monthly_pivot
-- Revenue forecasts of each unit beside the later actuals, by months ahead.
WITH versions AS (
    SELECT child_member AS version, max(current_month) AS c
    FROM version_members GROUP BY child_member HAVING max(version_type) = 'Production'
), totals AS (
    SELECT version, org, period, sum(t_m_revenue) AS total FROM monthly_pivot
    WHERE project <> '1' AND org IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM org_members o WHERE o.parent_member = org)
    GROUP BY ALL
), targets AS (
    SELECT DISTINCT v.version, v.c, t.period, (SELECT max(a.version) FROM versions a WHERE a.c = t.period) AS actual_version
    FROM versions v JOIN totals t ON t.version = v.version AND t.period > v.c
), pairs AS (
    SELECT g.version, g.c, g.period, t.org,
           coalesce(max(t.total) FILTER (t.version = g.version), 0) AS forecast,
           coalesce(max(t.total) FILTER (t.version = g.actual_version), 0) AS actual
    FROM targets g JOIN totals t ON t.period = g.period AND t.version IN (g.version, g.actual_version)
    WHERE g.actual_version IS NOT NULL GROUP BY ALL
)
SELECT org,
       CAST(date_diff('month', CAST(c || '-01' AS DATE), CAST(period || '-01' AS DATE)) AS INTEGER) AS horizon,
       count(*) AS pairs, sum(forecast) AS forecast, sum(actual) AS actual, sum(forecast) - sum(actual) AS bias,
       sum(abs(forecast - actual)) AS abs_error,
       CASE WHEN sum(actual) <> 0 THEN sum(abs(forecast - actual)) / sum(actual) END AS error_rate
FROM pairs GROUP BY ALL
