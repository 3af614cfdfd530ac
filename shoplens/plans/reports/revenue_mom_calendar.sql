-- Reference statement for revenue_mom_calendar, over the definitions in cleaned_tables.sql.
, mt AS (SELECT year_month, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue FROM valid_orders WHERE order_date IS NOT NULL GROUP BY year_month)
SELECT a.year_month, a.revenue, b.revenue AS prior_month_revenue, (a.revenue - b.revenue) / NULLIF(b.revenue, 0) AS growth
FROM mt a LEFT JOIN mt b ON b.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
