-- The resource dimension: every edge with its attributes and a consolidated (C) or leaf (N) type.
SELECT e.parent_member AS parent, e.child_member AS child, e.edge_weight AS weight, e.full_name, e.email, e.start_date, e.end_date, e.org_unit, e.job_title, e.employee_id, e.company, e.sort_key, e.subcontractor, e.last_name, e.former_full_name,
       CASE WHEN e.child_member IN (SELECT parent_member FROM resource_members
                                    WHERE parent_member IS NOT NULL AND parent_member <> '')
            THEN 'C' ELSE 'N' END AS type
FROM resource_members e
