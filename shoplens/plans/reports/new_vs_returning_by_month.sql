-- Reference statement for new_vs_returning_by_month, over the definitions in cleaned_tables.sql.
, d AS (SELECT * FROM valid_orders WHERE order_date IS NOT NULL),
fm AS (SELECT customer_id, MIN(year_month) AS first_month FROM d GROUP BY customer_id)
SELECT d.year_month, CAST(ROUND(COALESCE(SUM(CASE WHEN d.year_month = fm.first_month THEN revenue END), 0), 2) AS DOUBLE) AS new_customer_revenue,
       CAST(ROUND(COALESCE(SUM(CASE WHEN d.year_month <> fm.first_month THEN revenue END), 0), 2) AS DOUBLE) AS returning_customer_revenue
FROM d JOIN fm ON d.customer_id = fm.customer_id GROUP BY d.year_month ORDER BY d.year_month
