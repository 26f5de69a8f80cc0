-- with: tall_cube monthly_pivot
SELECT * FROM monthly_pivot
