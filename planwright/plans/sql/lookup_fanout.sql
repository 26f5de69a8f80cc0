-- Members with several distinct lookup tuples among their edges.
WITH p AS (SELECT DISTINCT child_member AS member, billing_mode, is_project, business_unit, manager, client_id,
                  client_name, name FROM project_members),
     v AS (SELECT DISTINCT child_member AS member, year, month_name, alias, current_month, previous_version,
                  next_version, version_type FROM version_members),
     m AS (SELECT DISTINCT child_member AS member, working_days FROM period_members
           WHERE length(child_member) = 7 AND working_days > 0)
SELECT 'project' AS dimension, member, count(*) AS variants FROM p GROUP BY member HAVING count(*) > 1
UNION ALL
SELECT 'version', member, count(*) FROM v GROUP BY member HAVING count(*) > 1
UNION ALL
SELECT 'period', member, count(*) FROM m GROUP BY member HAVING count(*) > 1
