-- with: tall_cube monthly_pivot enriched_rows
SELECT * FROM enriched_rows
