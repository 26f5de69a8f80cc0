-- with: tall_cube
SELECT version, org, substr(period, 1, 4) AS year, count(DISTINCT resource) AS active
FROM tall_cube
WHERE measure = 'T&M Days Produced' AND length(period) = 7 AND value_num > 0 AND resource IS NOT NULL
GROUP BY version, org, substr(period, 1, 4)
