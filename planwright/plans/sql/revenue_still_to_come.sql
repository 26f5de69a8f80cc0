-- with: tall_cube monthly_pivot
SELECT version, project, org, resource, period,
       CASE WHEN right(period, 2) = '12' THEN NULL ELSE
           coalesce(sum(coalesce(t_m_revenue, 0)) OVER (PARTITION BY version, project, org, resource, substr(period, 1, 4)
                    ORDER BY period ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) END AS year_to_go
FROM monthly_pivot
