-- Reference statement for customer_features, over the definitions in cleaned_tables.sql.
, f AS (
  SELECT customer_id, COUNT(*) AS order_count, SUM(revenue) AS total_revenue, SUM(profit) AS total_profit,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date, AVG(delivery_days) AS avg_delivery_days
  FROM valid_orders GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.email, c.gender, c.age, c.city, c.state, c.signup_date,
       COALESCE(f.order_count, 0) AS order_count, COALESCE(f.total_revenue, 0) AS total_revenue,
       COALESCE(f.total_profit, 0) AS total_profit, f.first_order_date, f.last_order_date, f.avg_delivery_days,
       CASE WHEN f.order_count IS NULL THEN 0
            ELSE CAST((2 * CAST(ROUND(f.total_revenue * 100) AS BIGINT) + f.order_count) // (2 * f.order_count) AS DECIMAL(18,0)) * 0.01 END
         AS average_order_value,
       COALESCE(f.order_count, 0) > 1 AS is_repeat_customer,
       CAST(CASE WHEN f.order_count IS NULL THEN 0 ELSE datediff('day', f.first_order_date, f.last_order_date) END AS INTEGER)
         AS customer_tenure_days
FROM customers_clean c LEFT JOIN f ON c.customer_id = f.customer_id
