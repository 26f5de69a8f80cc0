-- The measure dimension: every edge with its attributes and a consolidated (C) or leaf (N) type.
SELECT e.parent_member AS parent, e.child_member AS child, e.edge_weight AS weight, e.alias,
       CASE WHEN e.child_member IN (SELECT parent_member FROM measure_members
                                    WHERE parent_member IS NOT NULL AND parent_member <> '')
            THEN 'C' ELSE 'N' END AS type
FROM measure_members e
