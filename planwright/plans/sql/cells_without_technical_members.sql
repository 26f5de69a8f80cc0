-- with: tall_cube
SELECT * FROM tall_cube
WHERE org IS NOT NULL AND project IS NOT NULL AND resource IS NOT NULL
  AND resource NOT IN ('OVERFLOW', 'Resource~') AND NOT starts_with(resource, 'TBD')
  AND project NOT IN ('1', '~') AND NOT ends_with(org, '-~')
  AND org NOT IN (SELECT parent_member FROM org_members WHERE parent_member IS NOT NULL AND parent_member <> '')
