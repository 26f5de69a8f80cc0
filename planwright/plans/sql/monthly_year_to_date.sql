-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT period, version, project, org, resource, t_m_revenue_ytd, t_m_days_produced_ytd, days_booked_ytd,
       days_consumed_ytd, adjusted_days_ytd, margin_ytd, margin_t_m_ytd, utilization_ytd
FROM monthly_wide
