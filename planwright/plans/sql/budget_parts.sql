-- with: tall_cube edges
-- Budgets entered above unit and month, dealt to units and months in proportion to production.
WITH RECURSIVE below(node, member) AS (
    SELECT parent, child FROM edges WHERE axis = 'org'
    UNION SELECT b.node, e.child FROM below b JOIN edges e ON e.axis = 'org' AND e.parent = b.member
), targets AS (
    SELECT node, member, true AS above FROM below WHERE member NOT IN (SELECT parent FROM edges WHERE axis = 'org')
    UNION SELECT child_member, child_member, false FROM org_members
    WHERE child_member NOT IN (SELECT parent FROM edges WHERE axis = 'org')
), cells AS (
    SELECT version, measure, org, period, CAST(round(max(value_num), 2) * 100 AS HUGEINT) AS cents FROM tall_cube
    WHERE project <> '1' AND version IS NOT NULL AND org IS NOT NULL AND resource IS NOT NULL AND measure IS NOT NULL
    GROUP BY version, measure, org, period, project, resource HAVING max(value_num) IS NOT NULL
), sums AS (
    SELECT version, measure, org, period, sum(cents)::HUGEINT AS cents FROM cells GROUP BY ALL
), entered AS (
    SELECT s.version, s.measure, s.org AS entered_org, s.period AS entered_period, t.member AS org, s.cents,
           unnest(CASE WHEN length(s.period) = 7 THEN [s.period]
                       ELSE [s.period || '-' || lpad(CAST(m AS VARCHAR), 2, '0') FOR m IN range(1, 13)] END) AS period
    FROM sums s JOIN targets t ON t.node = s.org
    WHERE s.measure LIKE 'Budget %' AND (regexp_full_match(s.period, '[0-9]{4}') OR (t.above AND regexp_full_match(s.period, '[0-9]{4}-[0-9]{2}')))
), weighed AS (
    SELECT e.*, greatest(coalesce(w.cents, 0), 0) AS w FROM entered e LEFT JOIN sums w
      ON w.version = e.version AND w.org = e.org AND w.period = e.period
     AND w.measure = CASE WHEN e.measure LIKE '%Days' THEN 'Total Days' ELSE 'Total Production' END
), shared AS (
    SELECT *, CASE WHEN sum(w) OVER entry > 0 THEN w ELSE 1 END AS w1 FROM weighed
    WINDOW entry AS (PARTITION BY version, measure, entered_org, entered_period)
), cut AS (
    SELECT *, (abs(cents) * w1) // CAST(sum(w1) OVER entry AS HUGEINT) AS part, (abs(cents) * w1) % CAST(sum(w1) OVER entry AS HUGEINT) AS rest
    FROM shared WINDOW entry AS (PARTITION BY version, measure, entered_org, entered_period)
), dealt AS (
    SELECT *, part + CASE WHEN row_number() OVER (entry ORDER BY rest DESC, org, period) <= abs(cents) - sum(part) OVER entry THEN 1 ELSE 0 END AS n
    FROM cut WINDOW entry AS (PARTITION BY version, measure, entered_org, entered_period)
)
SELECT version, measure, entered_org, entered_period, org, period,
       CAST(cents / 100 AS DECIMAL(18, 2)) AS amount, CAST(sign(cents) * n / 100 AS DECIMAL(18, 2)) AS share
FROM dealt
