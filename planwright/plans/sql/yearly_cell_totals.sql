-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT version, project, org, resource, year, sum(t_m_revenue) AS t_m_revenue, sum(days_booked) AS days_booked,
       sum(adjusted_days) AS adjusted_days, sum(working_days) AS working_days, count(*) AS months
FROM monthly_wide GROUP BY version, project, org, resource, year
