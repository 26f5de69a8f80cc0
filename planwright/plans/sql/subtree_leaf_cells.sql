-- with: tall_cube
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent_member AS parent, child_member AS child FROM org_members WHERE parent_member <> ''
), walk(member) AS (
    SELECT 'Brightfold Consulting'
    UNION
    SELECT e.child FROM walk w JOIN edges e ON e.parent = w.member
), leaves AS (
    SELECT member FROM walk
    WHERE member NOT IN (SELECT parent_member FROM org_members WHERE parent_member <> '')
)
SELECT * FROM tall_cube WHERE org IN (SELECT member FROM leaves)
