-- Reference statement for order_count_distribution, over the definitions in cleaned_tables.sql.
SELECT order_count, COUNT(*) AS customers FROM active_customers GROUP BY order_count ORDER BY order_count LIMIT 10
