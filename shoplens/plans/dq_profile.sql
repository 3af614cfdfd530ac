-- Reference statement for dq_profile, over the definitions in cleaned_tables.sql.
SELECT 'customers' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT customer_id) - MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS duplicate_pk, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) + COUNT(*) FILTER (WHERE customer_name IS NULL) + COUNT(*) FILTER (WHERE email IS NULL) + COUNT(*) FILTER (WHERE gender IS NULL) + COUNT(*) FILTER (WHERE age IS NULL) + COUNT(*) FILTER (WHERE city IS NULL) + COUNT(*) FILTER (WHERE state IS NULL) + COUNT(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS total_nulls FROM customers
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT product_id) - MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS duplicate_pk, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) + COUNT(*) FILTER (WHERE product_name IS NULL) + COUNT(*) FILTER (WHERE category IS NULL) + COUNT(*) FILTER (WHERE sub_category IS NULL) + COUNT(*) FILTER (WHERE brand IS NULL) + COUNT(*) FILTER (WHERE cost_price IS NULL) + COUNT(*) FILTER (WHERE selling_price IS NULL) + COUNT(*) FILTER (WHERE ingest_seq IS NULL) AS BIGINT) AS total_nulls FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT order_id) - MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS duplicate_pk, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE customer_id IS NULL) + COUNT(*) FILTER (WHERE order_date IS NULL) + COUNT(*) FILTER (WHERE order_status IS NULL) + COUNT(*) FILTER (WHERE shipping_date IS NULL) + COUNT(*) FILTER (WHERE delivery_date IS NULL) + COUNT(*) FILTER (WHERE payment_id IS NULL) + COUNT(*) FILTER (WHERE ingest_seq IS NULL) + COUNT(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS total_nulls FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT order_item_id) - MAX(CASE WHEN order_item_id IS NULL THEN 1 ELSE 0 END) AS duplicate_pk, CAST(COUNT(*) FILTER (WHERE order_item_id IS NULL) + COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE product_id IS NULL) + COUNT(*) FILTER (WHERE quantity IS NULL) + COUNT(*) FILTER (WHERE unit_price IS NULL) + COUNT(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS total_nulls FROM order_items
UNION ALL
SELECT 'payments' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT payment_id) - MAX(CASE WHEN payment_id IS NULL THEN 1 ELSE 0 END) AS duplicate_pk, CAST(COUNT(*) FILTER (WHERE payment_id IS NULL) + COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE payment_method IS NULL) + COUNT(*) FILTER (WHERE payment_status IS NULL) + COUNT(*) FILTER (WHERE payment_amount IS NULL) + COUNT(*) FILTER (WHERE ingest_seq IS NULL) AS BIGINT) AS total_nulls FROM payments
UNION ALL
SELECT 'shipping' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT shipping_id) - MAX(CASE WHEN shipping_id IS NULL THEN 1 ELSE 0 END) AS duplicate_pk, CAST(COUNT(*) FILTER (WHERE shipping_id IS NULL) + COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE shipping_date IS NULL) + COUNT(*) FILTER (WHERE delivery_date IS NULL) + COUNT(*) FILTER (WHERE shipping_method IS NULL) + COUNT(*) FILTER (WHERE shipping_cost IS NULL) + COUNT(*) FILTER (WHERE ingest_seq IS NULL) AS BIGINT) AS total_nulls FROM shipping
UNION ALL
SELECT 'reviews' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT review_id) - MAX(CASE WHEN review_id IS NULL THEN 1 ELSE 0 END) AS duplicate_pk, CAST(COUNT(*) FILTER (WHERE review_id IS NULL) + COUNT(*) FILTER (WHERE order_id IS NULL) + COUNT(*) FILTER (WHERE customer_id IS NULL) + COUNT(*) FILTER (WHERE product_id IS NULL) + COUNT(*) FILTER (WHERE rating IS NULL) + COUNT(*) FILTER (WHERE review_date IS NULL) + COUNT(*) FILTER (WHERE ingest_seq IS NULL) AS BIGINT) AS total_nulls FROM reviews
