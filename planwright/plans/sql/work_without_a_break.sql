-- with: tall_cube monthly_pivot
-- Runs of booked months per person and project, and the months free after each.
WITH booked AS (
    SELECT version, resource, project, period, sum(days_booked) AS days,
           CAST(left(period, 4) AS INTEGER) * 12 + CAST(right(period, 2) AS INTEGER) AS m
    FROM monthly_pivot
    WHERE project <> '1' AND org IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM org_members o WHERE o.parent_member = org)
      AND version IS NOT NULL AND project NOT IN ('~', 'LEAVE')
      AND resource NOT IN ('OVERFLOW', 'Resource~') AND resource NOT LIKE 'TBD%'
    GROUP BY ALL HAVING sum(days_booked) > 0
), runs AS (
    SELECT *, m - row_number() OVER (PARTITION BY version, resource, project ORDER BY m) AS run FROM booked
), ends AS (
    SELECT version, resource, project, min(period) AS first_month, max(period) AS last_month,
           CAST(count(*) AS INTEGER) AS months, sum(days) AS days, max(m) AS last_m
    FROM runs GROUP BY version, resource, project, run
)
SELECT version, resource, project, first_month, last_month, months, days,
       CAST((SELECT min(b.m) FROM booked b WHERE b.version = e.version AND b.resource = e.resource AND b.m > e.last_m)
            - last_m - 1 AS INTEGER) AS free_months
FROM ends e
