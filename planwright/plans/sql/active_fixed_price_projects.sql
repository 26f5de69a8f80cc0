-- Projects with an edge that is fixed price and active.
SELECT DISTINCT child_member AS member FROM project_members WHERE billing_mode = 'Fixed price' AND is_active = '1'
