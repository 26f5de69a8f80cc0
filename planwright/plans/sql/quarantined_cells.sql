-- Raw cells failing a check, with the first reason that applies.
WITH marked AS (
    SELECT *,
           CASE WHEN regexp_full_match(value_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(value_text, ' 	
') AS DOUBLE) END AS v,
           row_number() OVER (PARTITION BY period_code, version_code, booking_code, org_unit, resource_code,
                                           measure_label, value_text) AS copy_no,
           (min(value_text) OVER w6 <> max(value_text) OVER w6)
           OR (bool_or(value_text IS NULL) OVER w6 AND bool_or(value_text IS NOT NULL) OVER w6) AS conflict
    FROM cube_cells
    WINDOW w6 AS (PARTITION BY period_code, version_code, booking_code, org_unit, resource_code, measure_label)
), reasons AS (
    SELECT period_code, version_code, booking_code, org_unit, resource_code, measure_label, value_text,
           CASE WHEN period_code IS NULL OR version_code IS NULL OR booking_code IS NULL OR org_unit IS NULL
                     OR resource_code IS NULL OR measure_label IS NULL THEN 'null_coordinate'
                WHEN period_code = '~' THEN 'placeholder_period'
                WHEN period_code NOT IN (SELECT child_member FROM period_members)
                     OR version_code NOT IN (SELECT child_member FROM version_members)
                     OR booking_code NOT IN (SELECT child_member FROM project_members)
                     OR org_unit NOT IN (SELECT child_member FROM org_members)
                     OR resource_code NOT IN (SELECT child_member FROM resource_members)
                     OR measure_label NOT IN (SELECT child_member FROM measure_members) THEN 'unknown_member'
                WHEN v IS NULL THEN 'bad_value'
                WHEN v = 0 THEN 'zero_value'
                WHEN copy_no > 1 THEN 'repeated_row'
                WHEN conflict THEN 'conflicting_cell'
           END AS reason
    FROM marked
)
SELECT * FROM reasons WHERE reason IS NOT NULL
