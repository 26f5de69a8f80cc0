-- with: tall_cube monthly_pivot
SELECT version, project, org, resource, period,
       coalesce(day_rate_monthly, max(CASE WHEN right(period, 2) = '12' THEN day_rate_annual END)
                OVER (PARTITION BY version, project, org, resource, substr(period, 1, 4))) AS rate,
       coalesce(buy_rate_monthly, max(CASE WHEN right(period, 2) = '12' THEN buy_rate_annual END)
                OVER (PARTITION BY version, project, org, resource, substr(period, 1, 4))) AS buy_rate
FROM monthly_pivot
