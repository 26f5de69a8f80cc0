-- with: tall_cube
WITH labels AS (
    SELECT DISTINCT child_member AS member, name AS label FROM project_members WHERE billing_mode = 'Fixed price'
)
SELECT l.label, sum(c.value_num) AS total
FROM tall_cube c JOIN labels l ON c.project = l.member
WHERE c.measure = 'Days Booked' AND c.version = 'FC_2025_06' AND length(c.period) = 7 AND c.period LIKE '2025%'
GROUP BY l.label
