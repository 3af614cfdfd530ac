-- Reference statement for dataset_statistics, over the definitions in cleaned_tables.sql.
SELECT (SELECT COUNT(DISTINCT customer_id) FROM orders_clean) AS ordering_customers,
       (SELECT MIN(order_date) FROM orders_clean) AS first_order_date, (SELECT MAX(order_date) FROM orders_clean) AS last_order_date,
       (SELECT COUNT(DISTINCT category) FROM products_clean) AS categories,
       CAST(ROUND((SELECT COUNT(*) FROM order_items_clean) / (SELECT COUNT(*) FROM orders_clean), 2) AS DOUBLE) AS items_per_order
