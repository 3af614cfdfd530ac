-- Reference statement for new_vs_returning_by_order, over the definitions in cleaned_tables.sql.
SELECT year_month, CAST(ROUND(COALESCE(SUM(CASE WHEN is_first_order THEN revenue END), 0), 2) AS DOUBLE) AS first_order_revenue,
       CAST(ROUND(COALESCE(SUM(CASE WHEN NOT is_first_order THEN revenue END), 0), 2) AS DOUBLE) AS repeat_order_revenue
FROM valid_orders WHERE order_date IS NOT NULL GROUP BY year_month ORDER BY year_month
