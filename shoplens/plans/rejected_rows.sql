-- Reference statement for rejected_rows, over the definitions in cleaned_tables.sql.
, copies AS (SELECT customer_id, n - 1 AS n FROM (SELECT *, COUNT(*) AS n FROM customers GROUP BY ALL)),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS _rn FROM shop_orders),
pay AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY ingest_seq) AS _rn FROM payments),
dropped AS (
  SELECT 'customers' AS table_name, customer_id AS row_id, 'exact_duplicates' AS reason, n AS rows FROM copies WHERE n > 0
  UNION ALL SELECT 'products', product_id, 'duplicate_ids', COUNT(*) - 1 FROM products GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_orders', order_id, CASE WHEN _rn > 1 THEN 'duplicate_ids' ELSE 'orphan_customer' END, 1 FROM o
  WHERE _rn > 1 OR order_id NOT IN (SELECT order_id FROM orders_clean)
  UNION ALL SELECT 'order_items', order_item_id, CASE WHEN order_item_id NOT IN (SELECT order_item_id FROM i_q) THEN 'bad_quantity'
    WHEN order_item_id IN (SELECT order_item_id FROM i_p WHERE unit_price IS NULL) THEN 'missing_price' ELSE 'orphan_parent' END, 1
  FROM order_items WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items_clean)
  UNION ALL SELECT 'payments', payment_id, CASE WHEN _rn > 1 THEN 'duplicate_ids' ELSE 'orphan_order' END, 1 FROM pay
  WHERE _rn > 1 OR order_id NOT IN (SELECT order_id FROM orders_clean)
  UNION ALL SELECT 'shipping', shipping_id, 'duplicate_ids', COUNT(*) - 1 FROM shipping GROUP BY shipping_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shipping', shipping_id, 'duplicate_orders', 1 FROM s_id WHERE shipping_id NOT IN (SELECT shipping_id FROM s_ord)
  UNION ALL SELECT 'shipping', shipping_id, 'orphan_order', 1 FROM s_ord WHERE shipping_id NOT IN (SELECT shipping_id FROM shipping_clean)
  UNION ALL SELECT 'reviews', review_id, 'duplicate_ids', COUNT(*) - 1 FROM reviews GROUP BY review_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'reviews', review_id, 'duplicate_orders', 1 FROM r_id WHERE review_id NOT IN (SELECT review_id FROM r_ord)
  UNION ALL SELECT 'reviews', review_id, 'orphan_parent', 1 FROM r_ord WHERE review_id NOT IN (SELECT review_id FROM reviews_clean))
SELECT table_name, row_id, reason, CAST(SUM(rows) AS BIGINT) AS rows FROM dropped GROUP BY ALL
