-- Reference statement for top_customers, over the definitions in cleaned_tables.sql.
, pc AS (SELECT customer_id, SUM(revenue) AS rev, COUNT(*) AS n FROM valid_orders GROUP BY customer_id),
rk AS (SELECT *, CAST(RANK() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank,
              CAST(DENSE_RANK() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_dense_rank,
              CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, customer_id) AS INTEGER) AS revenue_row_number FROM pc)
SELECT rk.customer_id, g.customer_name, g.city, g.state, CAST(ROUND(rev, 2) AS DOUBLE) AS lifetime_revenue, n AS order_count,
       CAST(ROUND((rev) / NULLIF(n, 0), 2) AS DOUBLE) AS average_order_value, revenue_rank, revenue_dense_rank, revenue_row_number
FROM rk LEFT JOIN geo g ON rk.customer_id = g.customer_id WHERE revenue_row_number <= 20 ORDER BY revenue_row_number
