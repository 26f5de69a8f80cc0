-- The project dimension: every edge with its attributes and a consolidated (C) or leaf (N) type.
SELECT e.parent_member AS parent, e.child_member AS child, e.edge_weight AS weight, e.external_id, e.name, e.client_id, e.client_name, e.client_and_name, e.project_type, e.org_unit, e.business_unit, e.manager, e.sort_key, e.force_display, e.is_client, e.is_project, e.billing_mode, e.start_date, e.end_date, e.start_epoch, e.end_epoch, e.is_active,
       CASE WHEN e.child_member IN (SELECT parent_member FROM project_members
                                    WHERE parent_member IS NOT NULL AND parent_member <> '')
            THEN 'C' ELSE 'N' END AS type
FROM project_members e
