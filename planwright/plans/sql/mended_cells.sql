-- Raw cells made valid by mending their measure label or number, and whether another row contradicts them.
WITH members AS (SELECT DISTINCT child_member AS m FROM measure_members),
spellings AS (SELECT lower(m) AS spelling, min(m) AS meant FROM members GROUP BY 1 HAVING count(*) = 1),
mended AS (
    SELECT c.*, coalesce(k.m, s.meant) AS measure, k.m IS NULL AND s.meant IS NOT NULL AS by_label,
           coalesce(regexp_full_match(value_text, '[\s\p{Z}]*-?[0-9]+,[0-9]+[\s\p{Z}]*'), false) AS by_value,
           CASE WHEN regexp_full_match(value_text, '[\s\p{Z}]*-?[0-9]+,[0-9]+[\s\p{Z}]*')
                  OR regexp_full_match(value_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(regexp_replace(replace(value_text, ',', '.'), '[\s\p{Z}]', '', 'g') AS DOUBLE) END AS value_num
    FROM cube_cells c LEFT JOIN members k ON k.m = c.measure_label
    LEFT JOIN spellings s ON s.spelling = lower(regexp_replace(c.measure_label, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
), judged AS (
    SELECT *, min(value_num) OVER cell <> max(value_num) OVER cell AS clash FROM mended
    WINDOW cell AS (PARTITION BY period_code, version_code, booking_code, org_unit, resource_code, measure)
)
SELECT period_code, version_code, booking_code, org_unit, resource_code, measure, value_num,
       concat_ws(',', CASE WHEN by_label THEN 'label' END, CASE WHEN by_value THEN 'value' END) AS repair, clash
FROM judged
WHERE (by_label OR by_value) AND measure IS NOT NULL AND value_num <> 0 AND period_code <> '~'
  AND period_code IN (SELECT child_member FROM period_members) AND version_code IN (SELECT child_member FROM version_members)
  AND booking_code IN (SELECT child_member FROM project_members) AND org_unit IN (SELECT child_member FROM org_members)
  AND resource_code IN (SELECT child_member FROM resource_members)
