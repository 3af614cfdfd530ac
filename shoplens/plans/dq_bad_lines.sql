-- Reference statement for dq_bad_lines, over the definitions in cleaned_tables.sql.
SELECT order_item_id, quantity, unit_price, discount, revenue FROM (
  SELECT order_item_id, quantity, unit_price, discount,
         CAST(ROUND(quantity * CAST(unit_price AS DECIMAL(18,2)) * (1 - CAST(discount AS DECIMAL(10,4))), 2) AS DOUBLE) AS revenue
  FROM order_items) WHERE quantity <= 0 OR revenue < 0
