-- Reference statement for state_revenue, over the definitions in cleaned_tables.sql.
SELECT state, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS orders, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue,
       CAST(ROUND((SUM(revenue)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS avg_order_value,
       CAST(row_number() OVER (ORDER BY SUM(revenue) DESC, state) AS INTEGER) AS revenue_rank
FROM valid_orders WHERE state IS NOT NULL GROUP BY state ORDER BY revenue_rank
