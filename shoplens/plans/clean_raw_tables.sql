-- Reference statement for clean_raw_tables, over the definitions in cleaned_tables.sql.
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS raw_rows, (SELECT COUNT(*) FROM customers_clean) AS clean_rows, (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM customers_clean) AS rows_removed
UNION ALL
SELECT 'products' AS table_name, (SELECT COUNT(*) FROM products) AS raw_rows, (SELECT COUNT(*) FROM products_clean) AS clean_rows, (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM products_clean) AS rows_removed
UNION ALL
SELECT 'orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS raw_rows, (SELECT COUNT(*) FROM orders_clean) AS clean_rows, (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM orders_clean) AS rows_removed
UNION ALL
SELECT 'order_items' AS table_name, (SELECT COUNT(*) FROM order_items) AS raw_rows, (SELECT COUNT(*) FROM order_items_clean) AS clean_rows, (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM order_items_clean) AS rows_removed
UNION ALL
SELECT 'payments' AS table_name, (SELECT COUNT(*) FROM payments) AS raw_rows, (SELECT COUNT(*) FROM payments_clean) AS clean_rows, (SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM payments_clean) AS rows_removed
UNION ALL
SELECT 'shipping' AS table_name, (SELECT COUNT(*) FROM shipping) AS raw_rows, (SELECT COUNT(*) FROM shipping_clean) AS clean_rows, (SELECT COUNT(*) FROM shipping) - (SELECT COUNT(*) FROM shipping_clean) AS rows_removed
UNION ALL
SELECT 'reviews' AS table_name, (SELECT COUNT(*) FROM reviews) AS raw_rows, (SELECT COUNT(*) FROM reviews_clean) AS clean_rows, (SELECT COUNT(*) FROM reviews) - (SELECT COUNT(*) FROM reviews_clean) AS rows_removed
