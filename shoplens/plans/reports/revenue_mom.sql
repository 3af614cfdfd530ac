-- Reference statement for revenue_mom, over the definitions in cleaned_tables.sql.
, mt AS (SELECT year_month, SUM(revenue) AS rev, SUM(profit) AS prof, COUNT(*) AS n FROM valid_orders WHERE order_date IS NOT NULL GROUP BY year_month)
SELECT year_month, CAST(ROUND(rev, 2) AS DOUBLE) AS monthly_revenue, CAST(ROUND(LAG(rev) OVER (ORDER BY year_month), 2) AS DOUBLE) AS prior_month_revenue,
       CAST(ROUND(100.0 * (rev - LAG(rev) OVER (ORDER BY year_month)) / NULLIF(LAG(rev) OVER (ORDER BY year_month), 0), 2) AS DOUBLE) AS mom_growth_pct
FROM mt ORDER BY year_month
