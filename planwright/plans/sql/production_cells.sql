-- with: tall_cube
SELECT * FROM tall_cube
WHERE version IN (SELECT child_member FROM version_members WHERE version_type = 'Production')
