-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT * FROM monthly_wide
