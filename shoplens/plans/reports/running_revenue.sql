-- Reference statement for running_revenue, over the definitions in cleaned_tables.sql.
, mt AS (SELECT year_month, SUM(revenue) AS rev, SUM(profit) AS prof, COUNT(*) AS n FROM valid_orders WHERE order_date IS NOT NULL GROUP BY year_month)
SELECT year_month, CAST(ROUND(rev, 2) AS DOUBLE) AS monthly_revenue,
       CAST(ROUND(SUM(rev) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_revenue,
       CAST(ROUND(AVG(rev) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS rolling_3mo_avg_revenue
FROM mt ORDER BY year_month
