-- Reference statement for cleaning_audit, over the definitions in cleaned_tables.sql.
SELECT 'customers' AS table_name, 'exact_duplicates' AS rule, CAST(((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM c_dist)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'customers' AS table_name, 'invalid_age' AS rule, CAST((SELECT COUNT(*) FROM c_dist WHERE age IS NOT NULL AND NOT (age BETWEEN 13 AND 100)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'customers' AS table_name, 'missing_age' AS rule, CAST((SELECT COUNT(*) FROM c_dist WHERE age IS NULL OR NOT (age BETWEEN 13 AND 100)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'customers' AS table_name, 'missing_email' AS rule, CAST((SELECT COUNT(*) FROM c_dist WHERE email IS NULL) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'products' AS table_name, 'duplicate_ids' AS rule, CAST(((SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM p_kept)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'products' AS table_name, 'missing_cost' AS rule, CAST(((SELECT COUNT(*) FROM p_norm WHERE cost_price IS NULL) - (SELECT COUNT(*) FROM p_cost WHERE cost_price IS NULL)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'products' AS table_name, 'bad_margin' AS rule, CAST((SELECT COUNT(*) FROM p_cost WHERE selling_price <= cost_price) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'shop_orders' AS table_name, 'duplicate_ids' AS rule, CAST(((SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM o_kept)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'shop_orders' AS table_name, 'missing_status' AS rule, CAST((SELECT COUNT(*) FROM o_kept WHERE order_status IS NULL) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'shop_orders' AS table_name, 'bad_delivery_date' AS rule, CAST((SELECT COUNT(*) FROM o_kept WHERE (CASE WHEN regexp_matches(delivery_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(delivery_date AS DATE) END) < (CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(order_date AS DATE) END)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'shop_orders' AS table_name, 'orphan_customer' AS rule, CAST(((SELECT COUNT(*) FROM o_norm) - (SELECT COUNT(*) FROM orders_clean)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'order_items' AS table_name, 'bad_quantity' AS rule, CAST(((SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM i_q)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'order_items' AS table_name, 'missing_price' AS rule, CAST((SELECT COUNT(*) FROM i_q WHERE unit_price IS NULL) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'order_items' AS table_name, 'orphan_parent' AS rule, CAST(((SELECT COUNT(*) FROM i_p WHERE unit_price IS NOT NULL) - (SELECT COUNT(*) FROM order_items_clean)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'payments' AS table_name, 'missing_amount' AS rule, CAST((SELECT COUNT(*) FROM pay_kept WHERE payment_amount IS NULL OR CAST(payment_amount AS DECIMAL(18,2)) < 0) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'payments' AS table_name, 'orphan_order' AS rule, CAST(((SELECT COUNT(*) FROM pay_kept) - (SELECT COUNT(*) FROM payments_clean)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'shipping' AS table_name, 'missing_cost' AS rule, CAST((SELECT COUNT(*) FROM s_norm s LEFT JOIN s_med m ON s.shipping_method = m.shipping_method WHERE s.shipping_cost IS NULL AND m.m IS NOT NULL) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'shipping' AS table_name, 'orphan_order' AS rule, CAST(((SELECT COUNT(*) FROM s_norm) - (SELECT COUNT(*) FROM shipping_clean)) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'reviews' AS table_name, 'missing_rating' AS rule, CAST((SELECT COUNT(*) FROM r_ord WHERE rating IS NULL) AS BIGINT) AS rows_affected
UNION ALL
SELECT 'reviews' AS table_name, 'orphan_parent' AS rule, CAST(((SELECT COUNT(*) FROM r_ord) - (SELECT COUNT(*) FROM reviews_clean)) AS BIGINT) AS rows_affected
