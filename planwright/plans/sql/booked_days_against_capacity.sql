-- with: tall_cube monthly_pivot
-- Booked and absent days per person and month against the working days between joining and leaving.
WITH people AS (
    SELECT r.child_member AS resource, max(r.start_date) AS first_day, nullif(max(r.end_date), '') AS last_day,
           (SELECT max(o.country) FROM org_members o WHERE o.child_member = max(r.org_unit)) AS country
    FROM resource_members r GROUP BY r.child_member HAVING max(r.start_date) <> ''
), load AS (
    SELECT version, resource, period,
           sum(CASE WHEN project <> 'LEAVE' THEN days_booked END) AS booked,
           sum(CASE WHEN project = 'LEAVE' THEN absence_days END) AS absent
    FROM monthly_pivot
    WHERE project <> '1' AND org IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM org_members o WHERE o.parent_member = org)
    GROUP BY ALL
), days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2015-01-01', DATE '2041-01-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) < 6
), capacity AS (
    SELECT p.resource, strftime(d.day, '%Y-%m') AS period, count(*) AS capacity
    FROM people p JOIN days d ON d.day >= CAST(p.first_day AS DATE) AND (p.last_day IS NULL OR d.day <= CAST(p.last_day AS DATE))
    WHERE NOT EXISTS (SELECT 1 FROM public_holidays h WHERE h.country = p.country AND h.holiday_date = d.day)
    GROUP BY ALL
)
SELECT l.version, l.resource, l.period, coalesce(booked, 0) AS booked, coalesce(absent, 0) AS absent,
       CAST(coalesce(capacity, 0) AS INTEGER) AS capacity,
       greatest(coalesce(booked, 0) + coalesce(absent, 0) - coalesce(capacity, 0), 0) AS overbooked
FROM load l JOIN people USING (resource) LEFT JOIN capacity c ON c.resource = l.resource AND c.period = l.period
WHERE coalesce(booked, absent) IS NOT NULL
