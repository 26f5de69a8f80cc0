-- with: tall_cube
SELECT * FROM tall_cube
