-- Reference statement for declining_customers, over the definitions in cleaned_tables.sql.
, d AS (SELECT customer_id, order_id, order_date, revenue,
                 row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS pos
          FROM valid_orders WHERE order_date IS NOT NULL),
pairs AS (SELECT a.customer_id, a.order_id, a.order_date, a.revenue, b.revenue AS prev
          FROM d a JOIN d b ON a.customer_id = b.customer_id AND a.pos = 1 AND b.pos = 2)
SELECT customer_id, order_id, order_date, CAST(revenue AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_order_revenue
FROM pairs WHERE revenue < prev ORDER BY prev - revenue DESC, customer_id LIMIT 20
