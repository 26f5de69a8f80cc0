-- The 64-column monthly table: enriched rows, running year-to-date sums and theoretical measures.
SELECT e.*,
       sum(t_m_revenue) OVER w AS t_m_revenue_ytd,
       sum(t_m_days_produced) OVER w AS t_m_days_produced_ytd,
       sum(days_booked) OVER w AS days_booked_ytd,
       sum(days_consumed) OVER w AS days_consumed_ytd,
       sum(adjusted_days) OVER w AS adjusted_days_ytd,
       sum(margin) OVER w AS margin_ytd,
       sum(margin_t_m) OVER w AS margin_t_m_ytd,
       CASE WHEN billing_mode IS NOT NULL AND billing_mode <> 'Fixed price' THEN t_m_revenue
            WHEN resource = 'OVERFLOW' THEN NULL
            ELSE adjusted_days * day_rate END AS theoretical_production,
       CASE WHEN round(adjusted_days * 100) / 100 IS NULL OR round(adjusted_days * 100) / 100 = 0 THEN NULL
            WHEN billing_mode IS NOT NULL AND billing_mode <> 'Fixed price' THEN t_m_revenue / (round(adjusted_days * 100) / 100)
            WHEN resource = 'OVERFLOW' THEN NULL
            ELSE day_rate END AS theoretical_day_rate,
       CASE WHEN working_days <> 0 THEN days_produced_absences / working_days END AS utilization,
       CASE WHEN sum(working_days) OVER w <> 0 THEN sum(adjusted_days) OVER w / sum(working_days) OVER w END AS utilization_ytd
FROM enriched_rows e
WINDOW w AS (PARTITION BY version, project, org, resource, year
             ORDER BY period, billing_mode ASC NULLS FIRST, is_project ASC NULLS FIRST, business_unit ASC NULLS FIRST, manager ASC NULLS FIRST, client_id ASC NULLS FIRST, client_name ASC NULLS FIRST, project_name ASC NULLS FIRST, working_days ASC NULLS FIRST, version_year ASC NULLS FIRST, version_month ASC NULLS FIRST, version_alias ASC NULLS FIRST, version_current_month ASC NULLS FIRST, previous_version ASC NULLS FIRST, next_version ASC NULLS FIRST, version_type ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
