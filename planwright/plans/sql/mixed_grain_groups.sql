-- with: tall_cube
WITH graded AS (
    SELECT *, CASE WHEN length(period) = 7 THEN 'month'
                   WHEN regexp_full_match(period, '[0-9]{4}') THEN 'year'
                   WHEN period LIKE '%\_YTD' ESCAPE '\' THEN 'ytd'
                   WHEN period LIKE '%\_YTG' ESCAPE '\' THEN 'ytg'
                   ELSE 'other' END AS grain
    FROM tall_cube
)
SELECT version, project, org, resource, measure, CAST(count(DISTINCT grain) AS INTEGER) AS grains,
       string_agg(DISTINCT grain, ',' ORDER BY grain) AS grain_list
FROM graded GROUP BY version, project, org, resource, measure
HAVING count(DISTINCT grain) > 1
