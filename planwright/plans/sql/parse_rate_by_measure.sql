-- with: tall_cube
WITH parsed AS (
    SELECT measure_label, value_text,
           CASE WHEN regexp_full_match(value_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(value_text, ' 	
') AS DOUBLE) END AS v
    FROM cube_cells
)
SELECT measure_label AS measure, count(*) AS cells,
       count(*) FILTER (WHERE value_text IS NULL) AS null_values,
       count(*) FILTER (WHERE value_text IS NOT NULL AND v IS NULL) AS unparsable,
       count(*) FILTER (WHERE v = 0) AS zero_values,
       (count(*) - count(*) FILTER (WHERE value_text IS NULL)
                 - count(*) FILTER (WHERE value_text IS NOT NULL AND v IS NULL)) / count(*) AS parse_rate
FROM parsed GROUP BY measure_label
