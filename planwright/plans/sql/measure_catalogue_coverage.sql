-- Leaf measures of the catalogue and how many fact rows carry each label exactly.
WITH leaves AS (
    SELECT DISTINCT child_member AS measure FROM measure_members
    WHERE child_member NOT IN (SELECT parent_member FROM measure_members WHERE parent_member <> '')
), counts AS (
    SELECT measure_label AS measure, count(*) AS n FROM cube_cells GROUP BY measure_label
)
SELECT l.measure, coalesce(c.n, 0) > 0 AS present, CAST(coalesce(c.n, 0) AS BIGINT) AS cells
FROM leaves l LEFT JOIN counts c USING (measure)
