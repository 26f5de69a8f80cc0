-- with: tall_cube monthly_pivot enriched_rows monthly_wide
SELECT version, project, org, resource, period,
       CASE WHEN billing_mode = 'Fixed price' THEN
           sum(theoretical_production) OVER (
               PARTITION BY version, project, org, resource, year
               ORDER BY period, billing_mode ASC NULLS FIRST, is_project ASC NULLS FIRST, business_unit ASC NULLS FIRST,
                        manager ASC NULLS FIRST, client_id ASC NULLS FIRST, client_name ASC NULLS FIRST,
                        project_name ASC NULLS FIRST, working_days ASC NULLS FIRST, version_year ASC NULLS FIRST,
                        version_month ASC NULLS FIRST, version_alias ASC NULLS FIRST,
                        version_current_month ASC NULLS FIRST, previous_version ASC NULLS FIRST,
                        next_version ASC NULLS FIRST, version_type ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS fixed_cumulative
FROM monthly_wide
