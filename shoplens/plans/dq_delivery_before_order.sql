-- Reference statement for dq_delivery_before_order, over the definitions in cleaned_tables.sql.
SELECT DISTINCT order_id, od AS order_date, dd AS delivery_date FROM (
  SELECT order_id, (CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(order_date AS DATE) END) AS od,
         (CASE WHEN regexp_matches(delivery_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(delivery_date AS DATE) END) AS dd
  FROM shop_orders) WHERE dd < od
