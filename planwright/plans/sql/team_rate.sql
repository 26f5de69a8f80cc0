-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT version, org, year, sum(t_m_revenue) AS revenue, sum(t_m_days_produced) AS days,
       CASE WHEN sum(t_m_days_produced) <> 0 THEN sum(t_m_revenue) / sum(t_m_days_produced) END AS day_rate
FROM monthly_wide GROUP BY version, org, year
