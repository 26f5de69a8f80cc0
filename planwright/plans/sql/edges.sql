-- Parent-child edges of the three booking axes, below the roots.
SELECT 'org' AS axis, parent_member AS parent, child_member AS child FROM org_members WHERE parent_member <> ''
UNION SELECT 'project', parent_member, child_member FROM project_members WHERE parent_member <> ''
UNION SELECT 'resource', parent_member, child_member FROM resource_members WHERE parent_member <> ''
