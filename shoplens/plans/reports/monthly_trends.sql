-- Reference statement for monthly_trends, over the definitions in cleaned_tables.sql.
, mt AS (SELECT year_month, SUM(revenue) AS rev, SUM(profit) AS prof, COUNT(*) AS n FROM valid_orders WHERE order_date IS NOT NULL GROUP BY year_month)
SELECT year_month, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue, CAST(ROUND(prof, 2) AS DOUBLE) AS profit, n AS orders,
       CAST(ROUND(100.0 * (rev - LAG(rev) OVER (ORDER BY year_month)) / NULLIF(LAG(rev) OVER (ORDER BY year_month), 0), 2) AS DOUBLE) AS revenue_mom_pct,
       CAST(ROUND(100.0 * (prof - LAG(prof) OVER (ORDER BY year_month)) / NULLIF(LAG(prof) OVER (ORDER BY year_month), 0), 2) AS DOUBLE) AS profit_mom_pct
FROM mt ORDER BY year_month
