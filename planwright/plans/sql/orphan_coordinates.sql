-- Fact coordinates missing from their dimension, with the rows carrying them.
WITH used AS (
    SELECT 'period_code' AS axis, period_code AS member FROM cube_cells
    UNION ALL SELECT 'version_code', version_code FROM cube_cells
    UNION ALL SELECT 'booking_code', booking_code FROM cube_cells
    UNION ALL SELECT 'org_unit', org_unit FROM cube_cells
    UNION ALL SELECT 'resource_code', resource_code FROM cube_cells
    UNION ALL SELECT 'measure_label', measure_label FROM cube_cells
), known AS (
    SELECT 'period_code' AS axis, child_member AS member FROM period_members
    UNION ALL SELECT 'version_code', child_member FROM version_members
    UNION ALL SELECT 'booking_code', child_member FROM project_members
    UNION ALL SELECT 'org_unit', child_member FROM org_members
    UNION ALL SELECT 'resource_code', child_member FROM resource_members
    UNION ALL SELECT 'measure_label', child_member FROM measure_members
)
SELECT axis, member, count(*) AS cells FROM used
WHERE member IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.axis = used.axis AND k.member = used.member)
GROUP BY axis, member
