-- Reference statement for dq_orphan_orders, over the definitions in cleaned_tables.sql.
SELECT DISTINCT o.order_id, o.customer_id FROM shop_orders o
WHERE o.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
