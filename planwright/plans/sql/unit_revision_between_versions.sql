-- with: tall_cube monthly_pivot enriched_rows monthly_wide
WITH links AS (
    SELECT DISTINCT child_member AS v, previous_version AS p FROM version_members
    WHERE previous_version IS NOT NULL AND previous_version <> ''
), sums AS (
    SELECT version, org, period, sum(t_m_revenue) AS rev, sum(adjusted_days) AS days
    FROM monthly_wide GROUP BY version, org, period
), cur AS (
    SELECT l.v AS version, l.p AS previous_version, s.org, s.period, s.rev, s.days FROM sums s JOIN links l ON s.version = l.v
), prev AS (
    SELECT l.v AS version, l.p AS previous_version, s.org, s.period, s.rev, s.days FROM sums s JOIN links l ON s.version = l.p
)
SELECT coalesce(c.version, p.version) AS version, coalesce(c.previous_version, p.previous_version) AS previous_version,
       coalesce(c.org, p.org) AS org, coalesce(c.period, p.period) AS period,
       c.rev AS revenue, p.rev AS previous_revenue, coalesce(c.rev, 0) - coalesce(p.rev, 0) AS revenue_change,
       c.days AS adjusted_days, p.days AS previous_adjusted_days,
       coalesce(c.days, 0) - coalesce(p.days, 0) AS adjusted_days_change
FROM cur c FULL OUTER JOIN prev p ON c.version = p.version AND c.previous_version = p.previous_version
     AND c.org IS NOT DISTINCT FROM p.org AND c.period = p.period
