-- with: tall_cube
SELECT org, sum(value_num) AS total, count(*) AS cells FROM tall_cube
WHERE measure = 'T&M Revenue' AND version = 'FC_2025_06' AND length(period) = 7
  AND period BETWEEN '2025-01' AND '2025-06'
GROUP BY org
