-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT version, project, org, resource, period, days_sold * day_rate AS revenue,
       days_bought * buy_day_rate AS cost,
       coalesce(t_m_revenue, 0) - coalesce(days_bought * buy_day_rate, 0) AS direct_margin
FROM monthly_wide
