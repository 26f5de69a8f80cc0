-- The latest Production version whose current month is not after 2025-06.
SELECT DISTINCT child_member AS version, current_month FROM version_members
WHERE version_type = 'Production' AND current_month <= '2025-06'
ORDER BY current_month DESC, version DESC LIMIT 1
