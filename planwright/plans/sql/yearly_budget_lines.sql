-- with: tall_cube
-- Yearly budget beside outcome per version, org and line; of cumulative measures the latest month counts.
WITH lines(line, budget_label, outcome_label) AS (
    VALUES ('revenue', 'Budget Revenue', 'Total Production'), ('days', 'Budget Days', 'Total Days'),
           ('tm_revenue', 'Budget T&M Revenue', 'T&M Revenue'), ('tm_days', 'Budget T&M Days', 'T&M Days Produced'),
           ('fixed_revenue', 'Budget Fixed Revenue', 'Fixed Revenue (Cumulative)'),
           ('fixed_days', 'Budget Fixed Days', 'Fixed Days (Cumulative)')
), months AS (
    SELECT version, project, org, resource, period, measure, max(value_num) AS v
    FROM tall_cube
    WHERE length(period) = 7 AND project <> '1' AND org IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM org_members o WHERE o.parent_member = tall_cube.org)
    GROUP BY ALL HAVING max(value_num) IS NOT NULL
), counted AS (
    SELECT *, substr(period, 1, 4) AS year,
           measure NOT LIKE '%(Cumulative)' OR period = max(period) OVER (
               PARTITION BY version, project, org, resource, measure, substr(period, 1, 4)) AS counts
    FROM months
), sums AS (
    SELECT c.version, c.org, c.year, l.line,
           sum(c.v) FILTER (c.measure = l.budget_label) AS budget,
           sum(c.v) FILTER (c.measure = l.outcome_label) AS outcome
    FROM counted c JOIN lines l ON c.measure IN (l.budget_label, l.outcome_label)
    WHERE c.counts GROUP BY ALL
)
SELECT version, org, year, line, budget, outcome,
       coalesce(outcome, 0) - coalesce(budget, 0) AS variance,
       CASE WHEN budget <> 0 THEN (coalesce(outcome, 0) - budget) / budget END AS variance_rate
FROM sums
