-- Reference statement for order_growth_mom, over the definitions in cleaned_tables.sql.
, mt AS (SELECT year_month, SUM(revenue) AS rev, SUM(profit) AS prof, COUNT(*) AS n FROM valid_orders WHERE order_date IS NOT NULL GROUP BY year_month)
SELECT year_month, n AS order_count, LAG(n) OVER (ORDER BY year_month) AS prior_month_orders,
       CAST(ROUND(100.0 * (n - LAG(n) OVER (ORDER BY year_month)) / NULLIF(LAG(n) OVER (ORDER BY year_month), 0), 2) AS DOUBLE) AS order_growth_pct
FROM mt ORDER BY year_month
