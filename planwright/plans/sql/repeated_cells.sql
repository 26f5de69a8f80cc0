-- Cells exported more than once: exact repeats or conflicting values.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(value_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   THEN TRY_CAST(trim(value_text, ' 	
') AS DOUBLE) END AS v
    FROM cube_cells
), g AS (
    SELECT period_code, version_code, booking_code, org_unit, resource_code, measure_label,
           count(*) AS rows,
           count(DISTINCT value_text) + max(CASE WHEN value_text IS NULL THEN 1 ELSE 0 END) AS distinct_values,
           max(v) AS max_value
    FROM parsed
    GROUP BY period_code, version_code, booking_code, org_unit, resource_code, measure_label
    HAVING count(*) > 1
)
SELECT period_code, version_code, booking_code, org_unit, resource_code, measure_label, rows,
       CAST(distinct_values AS BIGINT) AS distinct_values,
       CASE WHEN distinct_values = 1 THEN 'exact' ELSE 'conflicting' END AS kind, max_value
FROM g
