-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT version, resource, period,
       coalesce(sum(CASE WHEN project = 'LEAVE' THEN absence_days END), 0) AS absences,
       coalesce(sum(CASE WHEN project = '1' THEN adjusted_days END), 0) AS worked,
       coalesce(sum(CASE WHEN project = 'LEAVE' THEN absence_days END), 0)
       + coalesce(sum(CASE WHEN project = '1' THEN adjusted_days END), 0) AS days_and_absences
FROM monthly_wide WHERE project IN ('LEAVE', '1')
GROUP BY version, resource, period
