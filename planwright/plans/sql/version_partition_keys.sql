-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT period, version, project, org, resource FROM monthly_wide WHERE version = 'FC_2025_06'
