-- Month edges of 2020-01..2030-12 with quarter, YTD and YTG parents and FR working days.
WITH months AS (
    SELECT CAST(d AS DATE) AS first FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 MONTH) t(d)
), days AS (
    SELECT m.first, CAST(d AS DATE) AS day
    FROM months m, range(m.first, m.first + INTERVAL 1 MONTH, INTERVAL 1 DAY) t(d)
), working AS (
    SELECT first, CAST(count(*) AS DOUBLE) AS working_days FROM days
    WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM public_holidays WHERE country = 'FR')
    GROUP BY first
), attrs AS (
    SELECT m.first, strftime(m.first, '%Y-%m') AS child, year(m.first) AS y, month(m.first) AS mo,
           strftime(m.first - INTERVAL 1 MONTH, '%Y-%m') AS previous_month,
           strftime(m.first + INTERVAL 1 MONTH, '%Y-%m') AS next_month,
           CAST((year(m.first) - 1900) * 12 + month(m.first) AS INTEGER) AS month_value,
           coalesce(w.working_days, 0) AS working_days
    FROM months m LEFT JOIN working w ON w.first = m.first
), parents AS (
    SELECT child, y || 'Q' || CAST(quarter(first) AS VARCHAR) AS parent FROM attrs
    UNION ALL SELECT child, y || '_YTD' FROM attrs
    UNION ALL SELECT child, y || '_YTG' FROM attrs
    UNION ALL SELECT a.child, a.y || '-' || lpad(CAST(k AS VARCHAR), 2, '0') || '_YTD'
              FROM attrs a, range(1, 13) t(k) WHERE k >= a.mo
    UNION ALL SELECT a.child, a.y || '-' || lpad(CAST(k AS VARCHAR), 2, '0') || '_YTG'
              FROM attrs a, range(1, 13) t(k) WHERE k <= a.mo
)
SELECT p.parent, a.child, a.previous_month, a.next_month, a.month_value, a.working_days
FROM parents p JOIN attrs a USING (child)
