-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT period, version, project, org, resource, theoretical_production, theoretical_day_rate, utilization
FROM monthly_wide
