-- with: tall_cube
WITH t AS (
    SELECT org, sum(value_num) AS total FROM tall_cube
    WHERE measure = 'T&M Revenue' AND version = 'FC_2025_06' AND length(period) = 7
      AND period BETWEEN '2025-01' AND '2025-06'
    GROUP BY org
)
SELECT org, total, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, org ASC NULLS LAST) AS INTEGER) AS rank
FROM t
