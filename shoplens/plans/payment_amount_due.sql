-- Reference statement for payment_amount_due, over the definitions in cleaned_tables.sql.
, due AS (SELECT order_id, SUM(quantity * unit_price * (1 - discount)) AS d FROM order_items_clean GROUP BY order_id)
SELECT o.order_id, o.payment_id, CAST(COALESCE(ROUND(due.d, 2), 0) AS DECIMAL(18,2)) AS payment_amount
FROM orders_clean o LEFT JOIN due ON o.order_id = due.order_id
