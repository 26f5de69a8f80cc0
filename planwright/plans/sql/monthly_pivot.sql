-- Monthly cells pivoted to one row per month and cell, the largest value per measure.
SELECT period, version, project, org, resource,
       max(CASE WHEN measure = 'T&M Revenue' THEN value_num END) AS t_m_revenue,
       max(CASE WHEN measure = 'T&M Days Produced' THEN value_num END) AS t_m_days_produced,
       max(CASE WHEN measure = 'Days Booked' THEN value_num END) AS days_booked,
       max(CASE WHEN measure = 'Days Consumed' THEN value_num END) AS days_consumed,
       max(CASE WHEN measure = 'Days Produced + Absences' THEN value_num END) AS days_produced_absences,
       max(CASE WHEN measure = 'Absence Days' THEN value_num END) AS absence_days,
       max(CASE WHEN measure = 'Days Sold' THEN value_num END) AS days_sold,
       max(CASE WHEN measure = 'Days Bought' THEN value_num END) AS days_bought,
       max(CASE WHEN measure = 'Days Bought (Remaining)' THEN value_num END) AS days_bought_remaining,
       max(CASE WHEN measure = 'Days Bought (YTD)' THEN value_num END) AS days_bought_ytd,
       max(CASE WHEN measure = 'Day Rate Annual' THEN value_num END) AS day_rate_annual,
       max(CASE WHEN measure = 'Day Rate Monthly' THEN value_num END) AS day_rate_monthly,
       max(CASE WHEN measure = 'Buy Rate Annual' THEN value_num END) AS buy_rate_annual,
       max(CASE WHEN measure = 'Buy Rate Monthly' THEN value_num END) AS buy_rate_monthly,
       max(CASE WHEN measure = 'T&M Days Remaining' THEN value_num END) AS t_m_days_remaining,
       max(CASE WHEN measure = 'T&M Revenue Remaining' THEN value_num END) AS t_m_revenue_remaining,
       max(CASE WHEN measure = 'Fixed Days Remaining' THEN value_num END) AS fixed_days_remaining,
       max(CASE WHEN measure = 'Fixed Revenue Remaining' THEN value_num END) AS fixed_revenue_remaining,
       max(CASE WHEN measure = 'Margin T&M' THEN value_num END) AS margin_t_m,
       max(CASE WHEN measure = 'Margin Fixed' THEN value_num END) AS margin_fixed,
       max(CASE WHEN measure = 'Consumed Days Value' THEN value_num END) AS consumed_days_value,
       max(CASE WHEN measure = 'Valuation' THEN value_num END) AS valuation,
       max(CASE WHEN measure = 'Valuation Bought' THEN value_num END) AS valuation_bought,
       max(CASE WHEN measure = 'Valuation Sold' THEN value_num END) AS valuation_sold,
       max(CASE WHEN measure = 'Amount Bought (Remaining)' THEN value_num END) AS amount_bought_remaining,
       max(CASE WHEN measure = 'Amount Bought (YTD)' THEN value_num END) AS amount_bought_ytd,
       max(CASE WHEN measure = 'Monthly Headcount' THEN value_num END) AS monthly_headcount
FROM tall_cube
WHERE length(period) = 7
GROUP BY period, version, project, org, resource
