-- Reference statement for dq_duplicate_keys, over the definitions in cleaned_tables.sql.
SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS occurrences FROM customers GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'products', product_id, COUNT(*) FROM products GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_orders', order_id, COUNT(*) FROM shop_orders GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'payments', payment_id, COUNT(*) FROM payments GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'shipping', shipping_id, COUNT(*) FROM shipping GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'reviews', review_id, COUNT(*) FROM reviews GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'customers_clean', customer_id, COUNT(*) FROM customers_clean GROUP BY 2 HAVING COUNT(*) > 1
