-- Reference statement for weekday_pattern, over the definitions in cleaned_tables.sql.
SELECT day_of_week, COUNT(*) AS orders, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue,
       CAST(ROUND((SUM(revenue)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS avg_order_value,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, day_of_week) AS INTEGER) AS rank_by_orders
FROM valid_orders WHERE order_date IS NOT NULL GROUP BY day_of_week ORDER BY rank_by_orders
