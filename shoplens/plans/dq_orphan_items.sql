-- Reference statement for dq_orphan_items, over the definitions in cleaned_tables.sql.
SELECT order_item_id, order_id, product_id,
       CASE WHEN o IS NULL AND p IS NULL THEN 'both' WHEN o IS NULL THEN 'order' ELSE 'product' END AS missing
FROM (SELECT i.order_item_id, i.order_id, i.product_id,
             (SELECT 1 FROM shop_orders s WHERE s.order_id = i.order_id LIMIT 1) AS o,
             (SELECT 1 FROM products pr WHERE pr.product_id = i.product_id LIMIT 1) AS p FROM order_items i)
WHERE o IS NULL OR p IS NULL
