-- The period dimension: every edge with its attributes and a consolidated (C) or leaf (N) type.
SELECT e.parent_member AS parent, e.child_member AS child, e.edge_weight AS weight, e.name, e.description, e.time_aggregation, e.next_year, e.previous_year, e.quarter_value, e.next_month, e.previous_month, e.month_value, e.year_value, e.year_to_date, e.year_to_go, e.month_year_value, e.month_start_epoch, e.current_year, e.working_days,
       CASE WHEN e.child_member IN (SELECT parent_member FROM period_members
                                    WHERE parent_member IS NOT NULL AND parent_member <> '')
            THEN 'C' ELSE 'N' END AS type
FROM period_members e
