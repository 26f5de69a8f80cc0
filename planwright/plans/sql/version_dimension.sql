-- The version dimension: every edge with its attributes and a consolidated (C) or leaf (N) type.
SELECT e.parent_member AS parent, e.child_member AS child, e.edge_weight AS weight, e.alias, e.short_alias, e.month_name, e.year, e.previous_month, e.next_month, e.current_month, e.current_month_epoch, e.display_flag, e.previous_version, e.next_version, e.version_type,
       CASE WHEN e.child_member IN (SELECT parent_member FROM version_members
                                    WHERE parent_member IS NOT NULL AND parent_member <> '')
            THEN 'C' ELSE 'N' END AS type
FROM version_members e
