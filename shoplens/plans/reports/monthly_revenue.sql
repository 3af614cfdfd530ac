-- Reference statement for monthly_revenue, over the definitions in cleaned_tables.sql.
SELECT year_month, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS monthly_revenue, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS monthly_profit,
       COUNT(*) AS monthly_orders
FROM valid_orders WHERE order_date IS NOT NULL GROUP BY year_month ORDER BY year_month
