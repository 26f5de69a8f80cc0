-- with: tall_cube
WITH fixed AS (SELECT DISTINCT child_member FROM project_members WHERE billing_mode = 'Fixed price'),
vals AS (
    SELECT version, project, org, resource, period, measure, max(value_num) AS v FROM tall_cube
    WHERE measure IN ('Total Days', 'Days Booked') AND length(period) = 7
      AND project IN (SELECT child_member FROM fixed)
    GROUP BY version, project, org, resource, period, measure
), g AS (
    SELECT version, project, org, period,
           coalesce(sum(CASE WHEN measure = 'Total Days' THEN v END), 0) AS produced,
           coalesce(sum(CASE WHEN measure = 'Days Booked' AND resource <> 'OVERFLOW' THEN v END), 0) AS booked,
           count(*) FILTER (WHERE measure = 'Total Days' OR (measure = 'Days Booked' AND resource <> 'OVERFLOW')) AS n
    FROM vals GROUP BY version, project, org, period
)
SELECT version, project, org, period, produced, booked, produced - booked AS overflow_days FROM g WHERE n > 0
