-- with: tall_cube monthly_pivot enriched_rows monthly_wide
WITH t AS (
    SELECT client_name, sum(margin) AS margin FROM monthly_wide
    WHERE version = 'FC_2025_06' AND year = '2025' GROUP BY client_name
), r AS (
    SELECT client_name, margin,
           CAST(row_number() OVER (ORDER BY margin DESC, client_name ASC NULLS LAST) AS INTEGER) AS rank FROM t
)
SELECT * FROM r WHERE rank <= 20
