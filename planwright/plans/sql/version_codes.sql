-- Versions found in the facts with kind, current month and Production neighbours.
WITH codes AS (
    SELECT DISTINCT version_code AS version FROM cube_cells
    WHERE regexp_full_match(version_code, 'FC_[0-9]{4}_[0-9]{2}(_SIM_[0-9]{2})?')
), parsed AS (
    SELECT version, substr(version, 4, 4) AS year, substr(version, 9, 2) AS month,
           substr(version, 4, 4) || '-' || substr(version, 9, 2) AS current_month,
           CASE WHEN length(version) = 10 THEN 'Production' ELSE 'Simulation' END AS kind
    FROM codes
)
SELECT v.version, v.year, v.month, v.current_month, v.kind,
       (SELECT p.version FROM parsed p WHERE p.kind = 'Production' AND p.current_month < v.current_month
        ORDER BY p.current_month DESC LIMIT 1) AS previous_version,
       CASE WHEN v.kind = 'Production' THEN
           (SELECT p.version FROM parsed p WHERE p.kind = 'Production' AND p.current_month > v.current_month
            ORDER BY p.current_month LIMIT 1) END AS next_version
FROM parsed v
