-- Reference statement for dq_distinct_values, over the definitions in cleaned_tables.sql.
SELECT 'order_status' AS column_name, order_status AS value, COUNT(*) AS rows FROM shop_orders GROUP BY 2
UNION ALL SELECT 'payment_method', payment_method, COUNT(*) FROM payments GROUP BY 2
UNION ALL SELECT 'shipping_method', shipping_method, COUNT(*) FROM shipping GROUP BY 2
UNION ALL SELECT 'category', category, COUNT(*) FROM products GROUP BY 2
