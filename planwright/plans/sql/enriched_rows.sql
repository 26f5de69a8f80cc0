-- Pivoted rows with project, version and month attributes and the simple derived measures.
SELECT p.period, p.version, p.project, p.org, p.resource, p.t_m_revenue, p.t_m_days_produced, p.days_booked, p.days_consumed, p.days_produced_absences, p.absence_days, p.days_sold, p.days_bought, p.days_bought_remaining, p.days_bought_ytd, p.day_rate_annual, p.day_rate_monthly, p.buy_rate_annual, p.buy_rate_monthly, p.t_m_days_remaining, p.t_m_revenue_remaining, p.fixed_days_remaining, p.fixed_revenue_remaining, p.margin_t_m, p.margin_fixed, p.consumed_days_value, p.valuation, p.valuation_bought, p.valuation_sold, p.amount_bought_remaining, p.amount_bought_ytd, p.monthly_headcount,
       pr.billing_mode, pr.is_project, pr.business_unit, pr.manager, pr.client_id, pr.client_name, pr.project_name,
       v.version_year, v.version_month, v.version_alias, v.version_current_month, v.previous_version,
       v.next_version, v.version_type,
       substr(p.period, 1, 4) AS year, right(p.period, 2) AS month, m.working_days,
       coalesce(p.margin_t_m, 0) + coalesce(p.margin_fixed, 0) AS margin,
       coalesce(p.day_rate_monthly, p.day_rate_annual) AS day_rate,
       coalesce(p.buy_rate_monthly, p.buy_rate_annual) AS buy_day_rate,
       CASE WHEN pr.billing_mode = 'Fixed price' THEN p.days_booked ELSE p.t_m_days_produced END AS adjusted_days
FROM monthly_pivot p
LEFT JOIN (SELECT DISTINCT child_member, billing_mode, is_project, business_unit, manager, client_id, client_name,
                  name AS project_name FROM project_members) pr ON p.project = pr.child_member
LEFT JOIN (SELECT DISTINCT child_member, year AS version_year, month_name AS version_month, alias AS version_alias,
                  current_month AS version_current_month, previous_version, next_version, version_type
           FROM version_members) v ON p.version = v.child_member
LEFT JOIN (SELECT DISTINCT child_member, working_days FROM period_members
           WHERE length(child_member) = 7 AND working_days > 0) m ON p.period = m.child_member
