-- with: tall_cube
-- Monthly values three spreads of the middle half away from the middle half of their team's values.
WITH cells AS (
    SELECT version, org, measure, project, resource, period, max(value_num) AS value FROM tall_cube
    WHERE project <> '1' AND org IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM org_members o WHERE o.parent_member = org)
      AND length(period) = 7 AND resource <> 'OVERFLOW' AND version IS NOT NULL AND measure IS NOT NULL
    GROUP BY ALL HAVING max(value_num) IS NOT NULL
), limits AS (
    SELECT version, org, measure, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3
    FROM cells GROUP BY ALL
)
SELECT version, org, measure, project, resource, period, value, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
FROM cells JOIN limits USING (version, org, measure)
WHERE q3 > q1 AND (value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1))
